"""Jobs that ingest text files into typed tables."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from foreblock.operators import records, statistics
from foreblock.operators.keys import ENTRY_KEYS
from foreblock.schedule import DEFAULT_SCHEDULE
from foreblock.sources.day_files import read_day_files
from foreblock.sources.stores import SnapshotTable
from foreblock.sources.tables import read_parquet, overwrite_day_partitions

FEEDS = ("raw", "typed")
_MERGED_ATTACKS_SCHEMA = "day_idx int, log_date date, victim_id bigint, attacker_ip string, raw_records bigint, typed_records bigint"


def read_log_records(
    spark: SparkSession, log_dir: str, days: Iterable[int], strict: bool = False
) -> DataFrame:
    """Read the valid records from the given daily log files."""
    return records.parse_log_lines(read_day_files(spark, log_dir, days), strict)


def read_rating_files(
    spark: SparkSession,
    ratings_dir: str,
    days: Iterable[int],
    prefix: str = "ratings_",
    keep_duplicates: bool = False,
) -> DataFrame:
    """Read valid ratings for the given target days, keeping each pair's highest unless ``keep_duplicates`` is set."""
    ratings = records.parse_rating_lines(
        read_day_files(spark, ratings_dir, days, "target_day", prefix)
    )
    return ratings if keep_duplicates else records.deduplicate_ratings(ratings)


def ingest_logs(
    spark: SparkSession,
    log_dir: str,
    output_dir: str,
    days: Sequence[int] = DEFAULT_SCHEDULE.days,
    strict: bool = False,
) -> DataFrame:
    """Load daily log files into the ``records`` table and write invalid lines to ``quarantine``.

    Only the given day partitions are overwritten. In ``strict`` mode, an invalid 12-token line fails the job before
    any data is modified. Returns the full ``records`` table.
    """
    validated_lines = records.validate_log_lines(read_day_files(spark, log_dir, days))
    # Cache for the quarantine write so the files are read and parsed once. Only invalid lines keep their raw text.
    validated_lines = validated_lines.withColumn(
        "line", when(col("reason").isNotNull(), col("line"))
    ).persist()
    try:
        valid_records = records.filter_valid_records(validated_lines, strict)
        overwrite_day_partitions(
            valid_records, f"{output_dir}/records", "day_idx", days
        )
        quarantine(records.filter_invalid_lines(validated_lines), output_dir, days)
    finally:
        validated_lines.unpersist()
    return read_parquet(spark, f"{output_dir}/records", valid_records.schema)


def quarantine(
    rejected_lines: DataFrame,
    output_dir: str,
    days: Sequence[int] = DEFAULT_SCHEDULE.days,
    day_column: str = "day_idx",
) -> DataFrame:
    """Overwrite the given day partitions of ``quarantine`` with deduplicated rejected lines and ``copies`` counts."""
    distinct_lines = records.deduplicate_with_counts(rejected_lines)
    path = f"{output_dir}/quarantine"
    overwrite_day_partitions(
        distinct_lines.hint("rebalance", day_column), path, day_column, days
    )
    return read_parquet(rejected_lines.sparkSession, path, distinct_lines.schema)


def load_ratings(
    spark: SparkSession,
    ratings_dir: str,
    output_dir: str,
    days: Sequence[int] = DEFAULT_SCHEDULE.target_days,
    strict: bool = False,
    prefix: str = "ratings_",
) -> DataFrame:
    """Load rating files into the ``ratings`` table, with each pair's highest score and ``copies`` count.

    Invalid lines go to ``quarantine``, or fail the job in ``strict`` mode. Only the given day partitions are
    overwritten.
    """
    lines = read_day_files(spark, ratings_dir, days, "target_day", prefix)
    by_entry = records.parse_rating_lines(lines, strict).groupBy(*ENTRY_KEYS)
    ratings = by_entry.agg(F.max("score").alias("score"), F.count("*").alias("copies"))
    overwrite_day_partitions(
        ratings.hint("rebalance", "target_day"),
        f"{output_dir}/ratings",
        "target_day",
        days,
    )
    quarantine(records.get_rejected_rating_lines(lines), output_dir, days, "target_day")
    return read_parquet(spark, f"{output_dir}/ratings", ratings.schema)


def merge_log_feeds(feeds: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Merge records from one or more :data:`FEEDS` into the ``attacks`` table and return it.

    The table has one row per attack, with a ``<feed>_records`` row count for each feed. Counts for the supplied feeds
    are overwritten and the others are preserved, so the merge is idempotent and feeds can be merged in any order.
    """
    if not feeds or not set(feeds) <= set(FEEDS):
        raise ValueError(f"expected some of the feeds {FEEDS}, got {list(feeds)}")
    merge_keys = ("day_idx", "log_date", "victim_id", "attacker_ip")
    spark = next(iter(feeds.values())).sparkSession
    table = SnapshotTable(
        spark, f"{output_dir}/attacks", _MERGED_ATTACKS_SCHEMA, partition_by=["day_idx"]
    )

    def get_feed_counts(feed: str) -> DataFrame:
        df, count = (
            (feeds[feed], lit(1))
            if feed in feeds
            else (table.read(), col(f"{feed}_records"))
        )
        return df.filter(count > 0).select(*merge_keys, count.alias("records"))

    feed_counts = records.union_with_labels(
        "feed", {feed: get_feed_counts(feed) for feed in FEEDS}
    )
    count_columns = {
        f"{feed}_records": when(col("feed") == feed, col("records")).otherwise(0)
        for feed in FEEDS
    }
    merged = feed_counts.groupBy(*merge_keys).agg(
        *(F.sum(count).alias(name) for name, count in count_columns.items())
    )
    table.publish(merged.hint("rebalance", "day_idx"))
    return table.read()


def corpus_totals(
    spark: SparkSession,
    log_dir: str,
    days: Sequence[int] = DEFAULT_SCHEDULE.days,
    strict: bool = False,
) -> DataFrame:
    """Sum the daily distinct counts of attackers, victims and subnets across the given log files."""
    return statistics.corpus_totals(read_log_records(spark, log_dir, days, strict))
