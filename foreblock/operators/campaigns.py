"""Detect coordinated subnets by victim overlap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from foreblock.operators.graphs import connected_components
from foreblock.operators.keys import PAIR_KEYS, SUBNET, VICTIM
from foreblock.operators.similarity import SetJoin, Threshold
from foreblock.operators.skew import salted_join
from foreblock.sources.workspace import materialize

RELATED_SUBNETS_THRESHOLD = Threshold(min_shared=5, min_similarity=0.6)


def find_related_subnets(
    pairs: DataFrame, threshold: Threshold = RELATED_SUBNETS_THRESHOLD
) -> DataFrame:
    """Find subnet pairs with similar victim sets, given distinct, materialized victim-subnet pairs."""
    return (
        SetJoin(pairs, SUBNET, threshold)
        .pairs()
        .withColumnsRenamed({"a": "subnet_a", "b": "subnet_b"})
    )


def campaign_components(
    pairs: DataFrame, threshold: Threshold = RELATED_SUBNETS_THRESHOLD
) -> DataFrame:
    """Group subnets into campaigns, the connected components of the :func:`find_related_subnets` graph.

    Each campaign is identified by its minimum subnet.
    """
    components = connected_components(SetJoin(pairs, SUBNET, threshold).links())
    members = materialize(
        components.select(col("node").alias(SUBNET), col("component").alias("campaign"))
    )
    campaign_sizes = (
        pairs.select(*PAIR_KEYS)
        .join(members, SUBNET)
        .groupBy("campaign")
        .agg(
            count_distinct(SUBNET).alias("campaign_subnets"),
            count_distinct(VICTIM).alias("campaign_victims"),
        )
    )
    return salted_join(members, campaign_sizes, ["campaign"], across=[SUBNET]).select(
        SUBNET, *campaign_sizes.columns
    )
