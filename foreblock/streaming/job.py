"""Base class and helpers for streaming jobs: query lifecycle and exactly-once batch writes."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foreblock.session import temporary_settings
from foreblock.sources.stores import UpsertTable
from foreblock.sources.workspace import recycling, make_scratch_path

# State is unbounded without a watermark, so keep it on disk in RocksDB unless the session is configured otherwise.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``output_dir`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self._scratch = make_scratch_path(spark, "batch")

    @abstractmethod
    def transform(self, feed_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the feed."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform` output. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last written batch."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Call :meth:`apply_batch`, reusing the previous batch's scratch paths for intermediate results."""
        with recycling(self._scratch):
            self.apply_batch(batch_df, batch_id)

    def start(
        self,
        feed_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Trigger a batch every ``interval``, such as ``"1 minute"``. Without one, process available data and stop.

        The first run fixes the number of state ``partitions``, which defaults to the session's shuffle partitions.
        """
        writer = (
            self.transform(feed_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )
        # A query copies the session config on startup, so the overrides are only needed while it starts.
        with _START_LOCK:
            settings = {
                key: value
                for key, value in _STATE_DEFAULTS.items()
                if self.spark.conf.get(key, None) is None
            }
            if partitions:
                settings["spark.sql.shuffle.partitions"] = partitions
            with temporary_settings(self.spark, settings):
                return configure_trigger(
                    writer, f"{self.output_dir}/checkpoint", interval
                ).start()

    def run(
        self,
        feed_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> DataFrame:
        """:meth:`start` the job, await termination, and return the result."""
        self.start(feed_df, interval, partitions).awaitTermination()
        return self.read()


def configure_trigger(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def upsert_batch(table: UpsertTable, updates_df: DataFrame, batch_id: int) -> None:
    """Upsert a stateful query's batch. An already applied batch is still evaluated so that Spark commits its state."""
    if not table.upsert(updates_df, batch_id):
        updates_df.write.format("noop").mode("append").save()
