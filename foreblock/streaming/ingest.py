"""Streaming ingestion and deduplication of the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foreblock.operators.keys import PAIR_KEYS
from foreblock.operators.records import (
    parse_log_lines,
    get_rejected_log_lines,
    clean_feed_records,
)
from foreblock.sources.tables import read_output, overwrite_writer
from foreblock.streaming.arrivals import track_key_arrivals
from foreblock.streaming.job import StreamJob, configure_trigger


class LogIngestion:
    """Appends valid log lines to the ``records`` table, and invalid ones to ``quarantine`` with a rejection reason.

    Spark's file sink logs the files of committed batches, so a restart does not create duplicates.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def start(
        self, lines_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start one query per output table on a stream of ``(day_idx, line)``."""
        outputs = {
            "records": parse_log_lines(lines_df),
            "quarantine": get_rejected_log_lines(lines_df),
        }
        return [
            configure_trigger(
                df.writeStream, f"{self.output_dir}/checkpoint-{name}", interval
            ).start(
                f"{self.output_dir}/{name}", format="parquet", partitionBy="day_idx"
            )
            for name, df in outputs.items()
        ]

    def run(self, lines_df: DataFrame, interval: str | None = None) -> DataFrame:
        """:meth:`start` both queries, await termination, and return the records. If either fails, both are stopped."""
        queries = self.start(lines_df, interval)
        try:
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def read(self) -> DataFrame:
        schema = "day_idx int, log_date date, victim_id bigint, attacker_ip string, subnet string"
        return read_output(self.spark, f"{self.output_dir}/records", schema)

    def read_quarantine(self) -> DataFrame:
        return read_output(
            self.spark,
            f"{self.output_dir}/quarantine",
            "day_idx int, line string, reason string",
        )


class DailyPresence(StreamJob):
    """Deduplicates the feed by (victim, subnet, date) and appends each first occurrence to the ``presence`` table."""

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return (
            track_key_arrivals(clean_feed_records(feed_df), [*PAIR_KEYS, "log_date"])
            .filter("is_new")
            .drop("is_new")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        overwrite_writer(batch_df).parquet(
            f"{self.output_dir}/presence/batch={batch_id}"
        )

    def read(self) -> DataFrame:
        return read_output(
            self.spark,
            f"{self.output_dir}/presence",
            "victim_id bigint, subnet string, log_date date",
        )
