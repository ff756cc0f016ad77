"""History tables updated incrementally by day. Days may arrive out of order, and each is applied exactly once."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from foreblock.operators.intervals import merge_ranges
from foreblock.operators.keys import PAIR_KEYS
from foreblock.operators.skew import broadcast_if_small
from foreblock.sources.stores import UpsertTable, merge_by_aggregates


class PairHistory:
    """History table with one row per victim-subnet pair: its first and last dates, and file and record counts."""

    _SCHEMA = "victim_id bigint, subnet string, first_date date, last_date date, files bigint, last_file int, records bigint"

    def __init__(self, spark: SparkSession, path: str):
        merge_fn = merge_by_aggregates(
            PAIR_KEYS,
            first_date=F.min,
            last_date=F.max,
            files=F.sum,
            last_file=F.max,
            records=F.sum,
        )
        self._table = UpsertTable(spark, path, self._SCHEMA, merge_fn)

    def apply_files(self, records: DataFrame, days: Iterable[int]) -> None:
        """Upsert the given daily files one at a time. Rerun to resume after an interruption."""
        for day in _get_pending_days(self._table, records, "day_idx", days):
            by_pair = records.filter(col("day_idx") == day).groupBy(*PAIR_KEYS)
            updates = by_pair.agg(
                F.min("log_date").alias("first_date"),
                F.max("log_date").alias("last_date"),
                lit(1).cast("bigint").alias("files"),
                F.max("day_idx").alias("last_file"),
                count("*").alias("records"),
            )
            self._table.upsert(updates, change_id=day)

    def read(self) -> DataFrame:
        return self._table.read()


class ListingHistory:
    """History table with one row per experiment, victim, subnet and interval of consecutive days on the blacklist."""

    _KEYS = ("experiment", *PAIR_KEYS)
    _SCHEMA = "experiment string, victim_id bigint, subnet string, first_day int, last_day int"

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, self._SCHEMA, self._merge)

    def merge_days(self, delivered_lists: DataFrame, days: Iterable[int]) -> None:
        """Upsert the blacklists for the given target days, one day at a time."""
        for day in _get_pending_days(self._table, delivered_lists, "target_day", days):
            entries = (
                delivered_lists.filter(col("target_day") == day)
                .select(*self._KEYS)
                .dropna()
                .distinct()
            )
            self._table.upsert(
                entries.withColumns({"first_day": lit(day), "last_day": lit(day)}),
                change_id=day,
            )

    def read(self) -> DataFrame:
        """Return the intervals, with ``is_current`` set for those ending on their experiment's latest day with entries."""
        intervals = self._table.read()
        latest_days = intervals.groupBy("experiment").agg(
            F.max("last_day").alias("newest_day")
        )
        is_current = col("last_day") == col("newest_day")
        intervals_with_latest_day = intervals.join(
            broadcast_if_small(latest_days), "experiment"
        )
        return intervals_with_latest_day.select(
            *intervals.columns, is_current.alias("is_current")
        )

    @classmethod
    def _merge(cls, df: DataFrame) -> DataFrame:
        return merge_ranges(df, cls._KEYS, "first_day", "last_day")


def _get_pending_days(
    table: UpsertTable, df: DataFrame, day_column: str, days: Iterable[int]
) -> list[int]:
    """Return the ``days`` that have data and have not been applied yet. Days without data are left for a later run."""
    unapplied_days = [day for day in days if not table.has_applied(day)]
    available_days = (
        df.select(day_column).filter(col(day_column).isin(unapplied_days)).distinct()
    )
    return sorted(day for (day,) in available_days.collect())
