"""Jobs that write sketches and Bloom filters, and query them without rescanning the source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from foreblock.operators import sketches
from foreblock.operators.evaluation import ground_truth
from foreblock.operators.keys import ENTRY_KEYS, PAIR_KEYS, SUBNET, VICTIM
from foreblock.schedule import DEFAULT_SCHEDULE, Schedule
from foreblock.sources.tables import read_parquet, overwrite_day_partitions

_MATRIX_DIMENSIONS = {"victims": [VICTIM], "subnets": [SUBNET], "pairs": PAIR_KEYS}
_SUMMARIES_SCHEMA = "day_idx int, victims binary, subnets binary, pairs binary"
_FILTERS_SCHEMA = "target_day int, blocks bigint, block bigint, word_0 bigint, word_1 bigint, word_2 bigint, word_3 bigint"


def write_daily_summaries(
    records: DataFrame, path: str, days: Sequence[int] = DEFAULT_SCHEDULE.days
) -> None:
    """Write victim, subnet and pair sketches for the given days, leaving other partitions unchanged."""
    daily_sketches = sketches.build_daily_sketches(
        records.filter(col("day_idx").isin(*days)), _MATRIX_DIMENSIONS
    )
    overwrite_day_partitions(daily_sketches, path, "day_idx", days)


def estimate_range_cardinalities(
    spark: SparkSession, path: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Estimate distinct victim, subnet and pair counts for every day range from the stored sketches."""
    return sketches.estimate_range_counts(
        read_parquet(spark, path, _SUMMARIES_SCHEMA), schedule
    )


def write_bloom_filters(
    list_entries: DataFrame,
    path: str,
    days: Sequence[int] = DEFAULT_SCHEDULE.target_days,
) -> None:
    """Write a Bloom filter for each given target day, containing the victim-subnet pairs listed by any experiment."""
    valid_entries = list_entries.filter(col("target_day").isin(*days)).dropna(
        subset=PAIR_KEYS
    )
    overwrite_day_partitions(
        sketches.build_bloom_filters(valid_entries), path, "target_day", days
    )


def screen_attacks(
    records: DataFrame, path: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return ``attacks`` counts for the victim-subnet pairs that match their target day's stored Bloom filter."""
    attack_counts = (
        ground_truth(records, schedule)
        .groupBy(*ENTRY_KEYS)
        .agg(count("*").alias("attacks"))
    )
    return sketches.probe_bloom_filters(
        attack_counts, read_parquet(records.sparkSession, path, _FILTERS_SCHEMA)
    )
