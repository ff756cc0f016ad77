"""Low-cost approximate queries with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from foreblock.operators import sketches
from foreblock.operators.factor_search import shortlisted_top_subnets
from foreblock.operators.keys import SUBNET, VICTIM
from foreblock.operators.neighbors import SIMILAR_VICTIMS
from foreblock.operators.similarity import SetJoin
from foreblock.plans import summaries
from foreblock.plans.experiments import SHORT_LIST_LENGTH
from foreblock.queries import inputs
from foreblock.sources.tables import read_table


def approx_daily_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attackers, victims, subnets and victim-IP pairs per daily log file, with about 1% error."""
    dimensions = {
        "attackers": ["attacker_ip"],
        "victims": [VICTIM],
        "subnets": [SUBNET],
        "pairs": [VICTIM, "attacker_ip"],
    }
    return sketches.estimate_daily_counts(
        sketches.build_daily_sketches(inputs.records(spark, data_dir), dimensions)
    )


def approx_range_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating matrix size for every day range from stored daily sketches."""
    output_dir = inputs.output_folder(spark)
    summaries.write_daily_summaries(inputs.records(spark, data_dir), output_dir)
    return summaries.estimate_range_cardinalities(spark, output_dir)


def approx_heavy_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter subnets that account for at least 1% of a daily log file, using bounded memory."""
    return sketches.find_heavy_hitter_subnets(
        inputs.records(spark, data_dir), share=0.01
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per experiment and day, for limiting blacklists by threshold instead of length."""
    return sketches.estimate_score_quantiles(
        inputs.entries(spark, data_dir), (25, 50, 75, 90, 99)
    )


def approx_similar_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find victim pairs with similar attackers. The bounds used here prune most pairs with no false negatives."""
    pairs = SetJoin(
        inputs.materialize_pairs(spark, data_dir), VICTIM, SIMILAR_VICTIMS
    ).pairs()
    return pairs.withColumnsRenamed({"a": "victim_a", "b": "victim_b"})


def approx_factor_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build top-10 blacklists from the saved model, scoring only subnets that could outrank a shared candidate set."""
    victim_factors, subnet_factors = (
        read_table(spark, data_dir, name)
        for name in ("victim_factors", "subnet_factors")
    )
    return shortlisted_top_subnets(
        victim_factors, subnet_factors, SHORT_LIST_LENGTH, decimals=9
    )


def approx_list_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attacking pairs that match the stored Bloom filters: all blacklisted ones plus a few false positives."""
    output_dir = inputs.output_folder(spark)
    summaries.write_bloom_filters(
        read_table(spark, data_dir, "list_entries"), output_dir
    )
    return summaries.screen_attacks(inputs.records(spark, data_dir), output_dir)
