"""Exact distinct counting on a stream."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    java_method,
    lit,
    struct,
    xxhash64,
)


def track_key_arrivals(
    stream_df: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Emit each batch's distinct keys with their running ``aggs`` and an ``is_new`` flag for first-seen keys.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation combines them
    map-side. Each batch records a nonce in the key's state, and a key is new if it has seen only one nonce. A
    replayed batch starts from the previous batch's state, so it does not need to reuse the same nonce.
    """
    is_new = F.min("_batch") == F.max("_batch")
    tagged_df = stream_df.withColumn("_batch", _batch_nonce(stream_df.sparkSession))
    return tagged_df.groupBy(*keys).agg(is_new.alias("is_new"), *aggs)


def track_member_arrivals(
    stream_df: DataFrame,
    keys: Sequence[str],
    members: Mapping[str, Column],
    *aggs: Column
) -> DataFrame:
    """Apply :func:`track_key_arrivals` to several kinds of member per key.

    State is stored per member, so a key can have any number of members.
    """
    structs = (
        struct(lit(kind).alias("kind"), value.cast("string").alias("member"))
        for kind, value in members.items()
    )
    return track_key_arrivals(
        stream_df.select("*", inline(array(*structs))), [*keys, "kind", "member"], *aggs
    )


def new_members(kind: str) -> Column:
    """Return an aggregate that counts first-seen members of ``kind`` in a batch of :func:`track_member_arrivals`."""
    return count_if(col("is_new") & (col("kind") == kind)).alias(kind)


def _batch_nonce(spark: SparkSession) -> Column:
    """Return a random 64-bit value, generated once before each batch and shared by all its tasks and their retries.

    Timestamps can repeat, and Spark's built-in ``uuid`` would reuse the seed assigned at planning time.
    """
    random_uuid = java_method(lit("java.util.UUID"), lit("randomUUID"))
    return spark.range(0, 1, numPartitions=1).select(xxhash64(random_uuid)).scalar()
