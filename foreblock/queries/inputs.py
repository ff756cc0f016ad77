"""Helpers that load tables from a data directory and prepare them as job inputs."""

from pyspark.sql import DataFrame, SparkSession

from foreblock.operators.evaluation import subnet_ground_truth
from foreblock.operators.keys import PAIR_KEYS
from foreblock.operators.records import (
    deduplicate_ratings,
    clean_entries,
    aggregate_sightings,
    deduplicate_attacks,
    sightings,
    clean_feed_records,
)
from foreblock.schedule import DEFAULT_SCHEDULE
from foreblock.sources.day_files import write_day_files
from foreblock.sources.tables import read_table
from foreblock.sources.workspace import materialize, make_scratch_path
from foreblock.streaming.feeds import replay_as_stream


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_feed_records(read_table(spark, data_dir, "attack_logs"))


def materialize_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(sightings(records(spark, data_dir)))


def materialize_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(records(spark, data_dir).select(*PAIR_KEYS).distinct())


def truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return subnet_ground_truth(
        aggregate_sightings(deduplicate_attacks(records(spark, data_dir))),
        DEFAULT_SCHEDULE,
    )


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_ratings(read_table(spark, data_dir, "ratings"))


def materialize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(ratings(spark, data_dir))


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_entries(read_table(spark, data_dir, "list_entries"))


def unpack_log_files(spark: SparkSession, data_dir: str) -> str:
    """Write the ``log_lines`` table to daily text files and return their directory."""
    log_dir = make_scratch_path(spark, "logs")
    write_day_files(read_table(spark, data_dir, "log_lines"), log_dir)
    return log_dir


def unpack_rating_files(spark: SparkSession, data_dir: str) -> str:
    """Write the ``rating_lines`` table to text files by target day and return their directory."""
    rating_dir = make_scratch_path(spark, "ratings")
    write_day_files(
        read_table(spark, data_dir, "rating_lines"), rating_dir, "target_day"
    )
    return rating_dir


def partition_by_day(table: DataFrame, day_column: str) -> DataFrame:
    """Materialize the table partitioned by day, so a job that processes one day at a time reads each row once."""
    return materialize(table, day_column)


def stream_table(
    spark: SparkSession, data_dir: str, table: str = "attack_logs"
) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table), make_scratch_path(spark, "landing")
    )


def output_folder(spark: SparkSession) -> str:
    return make_scratch_path(spark, "output")
