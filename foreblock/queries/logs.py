"""Queries for ingesting and profiling attack logs."""

from pyspark.sql import DataFrame, SparkSession

from foreblock.operators import evaluation, services, statistics, windows
from foreblock.operators.keys import SIGHTING_KEYS
from foreblock.operators.records import (
    parse_log_lines,
    parse_service_records,
    get_rejected_log_lines,
)
from foreblock.plans import ingestion
from foreblock.plans.histories import PairHistory
from foreblock.queries import inputs
from foreblock.schedule import DEFAULT_SCHEDULE
from foreblock.sources.tables import read_table


def ingest_attack_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw daily files into a typed table with one row per valid line, including duplicates."""
    return ingestion.ingest_logs(
        spark, inputs.unpack_log_files(spark, data_dir), inputs.output_folder(spark)
    )


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines with their first failed check, for tracing faulty senders and replaying lines."""
    rejected_lines = get_rejected_log_lines(read_table(spark, data_dir, "log_lines"))
    return ingestion.quarantine(rejected_lines, inputs.output_folder(spark))


def daily_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw file before scoring by counting malformed, duplicate, late and future-dated lines."""
    return statistics.audit_log_files(
        read_table(spark, data_dir, "log_lines"), DEFAULT_SCHEDULE
    )


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the per-file counts of distinct attackers, victims and subnets across the raw corpus."""
    return ingestion.corpus_totals(spark, inputs.unpack_log_files(spark, data_dir))


def load_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rating files into a typed rating matrix with each pair's maximum score and line count."""
    return ingestion.load_ratings(
        spark, inputs.unpack_rating_files(spark, data_dir), inputs.output_folder(spark)
    )


def merge_log_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw and typed feeds into one row per attack, with a record count for each feed."""
    feeds = {
        "raw": parse_log_lines(read_table(spark, data_dir, "log_lines")),
        "typed": inputs.records(spark, data_dir),
    }
    return ingestion.merge_log_feeds(feeds, inputs.output_folder(spark))


def upsert_pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily files one at a time into the victim-subnet history table and return it."""
    history = PairHistory(spark, inputs.output_folder(spark))
    records_by_day = inputs.partition_by_day(
        inputs.records(spark, data_dir).select(*SIGHTING_KEYS), "day_idx"
    )
    history.apply_files(records_by_day, DEFAULT_SCHEDULE.days)
    return history.read()


def subnet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attack activity by daily file and /24 subnet."""
    return statistics.aggregate_by_subnet(inputs.records(spark, data_dir))


def subnet_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map subnets to 32-bit keys, flagging non-IPv4 and ambiguous values."""
    return statistics.build_subnet_keys(inputs.records(spark, data_dir))


def daily_attack_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (victim, attacker IP) pairs in each daily file."""
    return statistics.get_daily_attack_pairs(inputs.records(spark, data_dir))


def daily_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of attackers, victims and subnets for each daily file."""
    return statistics.daily_cardinalities(inputs.records(spark, data_dir))


def window_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training data for the recency models: each pair's attack dates and their ages in each window."""
    return windows.compute_window_presence(
        inputs.materialize_sightings(spark, data_dir), DEFAULT_SCHEDULE
    )


def window_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's anchor date (age 0). A positive shift caused by few victims suggests clock skew."""
    return windows.compute_window_anchors(
        inputs.records(spark, data_dir), DEFAULT_SCHEDULE
    )


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attacks observed on each target day, used to evaluate that day's blacklists."""
    return evaluation.ground_truth(inputs.records(spark, data_dir), DEFAULT_SCHEDULE)


def recurrence_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attack recurrence rate for each five-day history pattern, which motivates recency weighting."""
    return statistics.compute_recurrence_by_history(
        inputs.records(spark, data_dir), DEFAULT_SCHEDULE
    )


def return_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of days between a subnet's attacks on a victim, to help choose a blacklist entry TTL."""
    return statistics.compute_attack_gap_histogram(inputs.records(spark, data_dir))


def subnet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each cohort of subnets first seen on the same day."""
    return statistics.compute_subnet_retention(
        inputs.records(spark, data_dir), DEFAULT_SCHEDULE
    )


def victim_reporting_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each contributor's reporting gaps, invalid rows and misdated records."""
    return statistics.compute_reporting_health(
        read_table(spark, data_dir, "attack_logs"), DEFAULT_SCHEDULE
    )


def early_warning_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each contributor detects attackers before others, which makes shared blacklists useful."""
    return statistics.count_early_warnings(inputs.records(spark, data_dir))


def service_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw file's attacker count per protocol and port with the mean over the previous five files."""
    return services.compute_service_trends(
        parse_service_records(read_table(spark, data_dir, "log_lines")),
        DEFAULT_SCHEDULE,
    )
