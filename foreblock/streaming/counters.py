"""Exact streaming counts: daily feed cardinalities, blocked attacks, and hourly victims per subnet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, unix_date, window

from foreblock.operators.keys import ENTRY_KEYS, LIST_KEYS, DAY_KEYS
from foreblock.operators.records import clean_entries, clean_feed_records
from foreblock.sources.stores import UpsertTable, merge_by_aggregates
from foreblock.sources.workspace import materialize
from foreblock.streaming.arrivals import track_member_arrivals, new_members
from foreblock.streaming.job import StreamJob, upsert_batch


class DailyCardinalities(StreamJob):
    """Counts records and distinct attackers, victims and subnets per attack date, including late-arriving rows."""

    _SCHEMA = "log_date date, records bigint, attackers bigint, victims bigint, subnets bigint"
    _COUNTED = {"attackers": "attacker_ip", "victims": "victim_id", "subnets": "subnet"}

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        merge_fn = merge_by_aggregates(
            ["log_date"], records=F.max, **dict.fromkeys(self._COUNTED, F.sum)
        )
        self._counts = UpsertTable(
            spark, f"{output_dir}/counts", self._SCHEMA, merge_fn
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        # All rows for a date share one member of kind "all", so its running count is the date's record count.
        members = {
            "all": lit(""),
            **{kind: col(column) for kind, column in self._COUNTED.items()},
        }
        return track_member_arrivals(
            clean_feed_records(feed_df),
            ["log_date"],
            members,
            count("*").alias("records"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.groupBy("log_date").agg(
            F.max("records").alias("records"), *map(new_members, self._COUNTED)
        )
        upsert_batch(self._counts, updates_df, batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()


class HitCounts(StreamJob):
    """Joins live attacks to deployed blacklists, and counts the hits and matched entries of each list.

    The lists are partitioned by target day, so a batch reads only the partitions for the days it contains.
    """

    _SCHEMA = "experiment string, target_day int, victim_id bigint, hit_count bigint, used_entries bigint"

    def __init__(self, spark: SparkSession, output_dir: str, entries_df: DataFrame):
        super().__init__(spark, output_dir)
        self._entries = materialize(
            clean_entries(entries_df).drop("score").hint("rebalance", *DAY_KEYS),
            *DAY_KEYS,
        )
        merge_fn = merge_by_aggregates(
            ["experiment", *LIST_KEYS], hit_count=F.sum, used_entries=F.sum
        )
        self._counts = UpsertTable(
            spark, f"{output_dir}/counts", self._SCHEMA, merge_fn
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        attack_key = concat_ws(" ", unix_date("log_date"), "attacker_ip")
        records_df = clean_feed_records(feed_df).withColumnRenamed(
            "day_idx", "target_day"
        )
        return track_member_arrivals(
            records_df, ENTRY_KEYS, {"hit_count": attack_key, "used_entries": lit("")}
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize before the join. With no entries, Spark would otherwise skip both the join and the state update.
        grouped = batch_df.filter("is_new").groupBy(*ENTRY_KEYS)
        increments_df = materialize(
            grouped.agg(new_members("hit_count"), new_members("used_entries"))
        )
        days = [day for (day,) in increments_df.select(*DAY_KEYS).distinct().collect()]
        entries_df = self._entries.filter(col("target_day").isin(days))
        self._counts.upsert(
            self._counts.merge(increments_df.join(entries_df, list(ENTRY_KEYS))),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._counts.read()


class ScanAlerts(StreamJob):
    """Maintains one alert per subnet and hourly tumbling window in which it attacked at least ``min_victims``."""

    _KEYS = ["subnet", "hour_start"]
    _SCHEMA = "subnet string, hour_start timestamp_ntz, victims bigint, hosts bigint, first_seen timestamp_ntz"

    def __init__(self, spark: SparkSession, output_dir: str, min_victims: int = 5):
        super().__init__(spark, output_dir)
        self._min_victims = min_victims
        merge_by_sum = merge_by_aggregates(
            self._KEYS, victims=F.sum, hosts=F.sum, first_seen=F.min
        )
        merge_by_max = merge_by_aggregates(
            self._KEYS, victims=F.max, hosts=F.max, first_seen=F.min
        )
        self._tallies = UpsertTable(
            spark, f"{output_dir}/tallies", self._SCHEMA, merge_by_sum
        )
        self._alerts = UpsertTable(
            spark, f"{output_dir}/alerts", self._SCHEMA, merge_by_max
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        # Unlike date_trunc, a window does not depend on the session time zone.
        hour_start = window("seen_at", "1 hour").start
        records_df = (
            clean_feed_records(feed_df)
            .dropna(subset="seen_at")
            .withColumn("hour_start", hour_start)
        )
        members = {"victims": col("victim_id"), "hosts": col("attacker_ip")}
        return track_member_arrivals(
            records_df, self._KEYS, members, F.min("seen_at").alias("first_seen")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(*self._KEYS)
        updates_df = grouped.agg(
            new_members("victims"),
            new_members("hosts"),
            F.min("first_seen").alias("first_seen"),
        )
        upsert_batch(self._tallies, updates_df, batch_id)
        updated_counts_df = self._tallies.read(
            lambda df: df.join(self._tallies.last_change(), self._KEYS, "left_semi")
        )
        self._alerts.upsert(
            updated_counts_df.filter(col("victims") >= self._min_victims), batch_id
        )

    def read(self) -> DataFrame:
        return self._alerts.read()
