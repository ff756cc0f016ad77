"""Sessionization of packet records into attack sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_dt_interval, window

from foreblock.operators.intervals import with_run_start
from foreblock.operators.keys import PAIR_KEYS
from foreblock.operators.records import clean_feed_records
from foreblock.sources.stores import UpsertTable
from foreblock.streaming.job import StreamJob


class AttackSessions(StreamJob):
    """Maintains attack sessions per victim and subnet, split by inactivity gaps longer than ``gap_minutes``.

    A late row can merge two existing sessions, which Spark's session windows support only in complete output mode.
    State is kept in a table instead, with one row per session and host. Packets are pre-aggregated per host and
    tumbling window of ``gap_minutes``, which cannot span two sessions, so even a hot key produces few rows.
    """

    _SCHEMA = (
        "victim_id bigint, subnet string, attacker_ip string, "
        "started timestamp_ntz, ended timestamp_ntz, records bigint"
    )

    def __init__(self, spark: SparkSession, output_dir: str, gap_minutes: int = 30):
        super().__init__(spark, output_dir)
        self._gap_minutes = gap_minutes
        self._hosts = UpsertTable(
            spark, f"{output_dir}/session_hosts", self._SCHEMA, self._join_up
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return (
            clean_feed_records(feed_df)
            .dropna(subset="seen_at")
            .select(*PAIR_KEYS, "attacker_ip", "seen_at")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(
            *PAIR_KEYS, "attacker_ip", window("seen_at", f"{self._gap_minutes} minutes")
        )
        intervals_df = grouped.agg(
            F.min("seen_at").alias("started"),
            F.max("seen_at").alias("ended"),
            count("*").alias("records"),
        )
        self._hosts.upsert(self._join_up(intervals_df), batch_id)

    def read(self) -> DataFrame:
        by_session = self._hosts.read().groupBy(*PAIR_KEYS, "started")
        return by_session.agg(
            F.max("ended").alias("ended"),
            F.sum("records").alias("records"),
            count("*").alias("hosts"),
        )

    def _join_up(self, intervals_df: DataFrame) -> DataFrame:
        gap = make_dt_interval(mins=lit(self._gap_minutes))
        # Repartition by pair so that grouping by host or by session needs no further shuffle.
        sessionized_df = with_run_start(
            intervals_df.repartition(*PAIR_KEYS), PAIR_KEYS, "started", "ended", gap
        )
        by_session_host = sessionized_df.groupBy(
            *PAIR_KEYS, "attacker_ip", col("run_start").alias("started")
        )
        return by_session_host.agg(
            F.max("ended").alias("ended"), F.sum("records").alias("records")
        )
