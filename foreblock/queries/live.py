"""Streaming jobs, each run to completion on a stored table replayed in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from foreblock.operators.skew import choose_partition_count
from foreblock.queries import inputs
from foreblock.sources.day_files import stream_day_files
from foreblock.sources.tables import read_table
from foreblock.streaming.counters import DailyCardinalities, HitCounts, ScanAlerts
from foreblock.streaming.factors import FactorUpdates
from foreblock.streaming.feeds import files_per_batch
from foreblock.streaming.ingest import DailyPresence, LogIngestion
from foreblock.streaming.job import StreamJob
from foreblock.streaming.scores import EwmaScores, LinearBlacklists
from foreblock.streaming.sessions import AttackSessions


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw files into the typed table as they arrive, processing each line exactly once."""
    log_dir = inputs.unpack_log_files(spark, data_dir)
    lines = stream_day_files(spark, log_dir, files_per_batch(spark, log_dir))
    return LogIngestion(spark, inputs.output_folder(spark)).run(lines)


def stream_daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to one row per victim, subnet and date."""
    return _run_streaming_job(
        DailyPresence(spark, inputs.output_folder(spark)), data_dir
    )


def stream_daily_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact running counts of records, attackers, victims and subnets per attack date."""
    return _run_streaming_job(
        DailyCardinalities(spark, inputs.output_folder(spark)), data_dir
    )


def stream_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of the attacks blocked by each published blacklist."""
    job = HitCounts(
        spark, inputs.output_folder(spark), read_table(spark, data_dir, "list_entries")
    )
    return _run_streaming_job(job, data_dir)


def stream_linear_blacklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the linear top-2000 blacklists as records arrive and old files expire from the window."""
    return _run_streaming_job(
        LinearBlacklists(spark, inputs.output_folder(spark)), data_dir
    )


def stream_ewma_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each victim-subnet pair's EWMA score over its full history."""
    return _run_streaming_job(EwmaScores(spark, inputs.output_folder(spark)), data_dir)


def stream_scan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each hourly tumbling window in which a subnet attacks five or more victims."""
    return _run_streaming_job(ScanAlerts(spark, inputs.output_folder(spark)), data_dir)


def stream_attack_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize attacks by victim and subnet, starting a new session after a gap of more than 30 minutes."""
    return _run_streaming_job(
        AttackSessions(spark, inputs.output_folder(spark)), data_dir
    )


def stream_factor_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved model incrementally from the ratings stream and return the final top-10 blacklists."""
    saved_factors = (
        read_table(spark, data_dir, name)
        for name in ("victim_factors", "subnet_factors")
    )
    return _run_streaming_job(
        FactorUpdates(spark, inputs.output_folder(spark), *saved_factors),
        data_dir,
        "ratings",
    )


def _run_streaming_job(
    job: StreamJob, data_dir: str, table: str = "attack_logs"
) -> DataFrame:
    """Replay ``table`` through ``job``. Spark can't coalesce state partitions, so small tables start with fewer."""
    num_partitions = choose_partition_count(
        job.spark, read_table(job.spark, data_dir, table).count()
    )
    return job.run(
        inputs.stream_table(job.spark, data_dir, table), partitions=num_partitions
    )
