"""Read and write the Parquet tables of a data directory, and Parquet tables partitioned by day."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from foreblock.sources.filesystem import Location

SCHEMAS = {
    "attack_logs": "day_idx int, log_date date, victim_id bigint, attacker_ip string, seen_at timestamp_ntz",
    "log_lines": "day_idx int, line string",
    "rating_lines": "target_day int, line string",
    "ratings": "target_day int, victim_id bigint, subnet string, score double",
    "list_entries": "experiment string, target_day int, victim_id bigint, subnet string, score double",
    "victim_factors": "victim_id bigint, features array<double>",
    "subnet_factors": "subnet string, features array<double>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables defined in :data:`SCHEMAS`."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with all columns, including partition columns, in ``schema`` order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if no batch has been written yet."""
    return (
        read_parquet(spark, path, schema)
        if Location(spark, path).exists()
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def overwrite_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites the entire directory, regardless of the session's partition overwrite mode."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def partition_overwrite_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in ``df``."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )


def overwrite_day_partitions(
    df: DataFrame, path: str, day_column: str, days: Iterable[int]
) -> None:
    """Overwrite the given day partitions of a Parquet table with ``df``, preserving all other partitions.

    Spark overwrites only partitions that receive rows, so a reloaded day that is now empty is truncated separately.
    """
    table_dir = Location(df.sparkSession, path)
    reloaded_partitions = {f"{day_column}={day}" for day in days}.intersection(
        table_dir.names()
    )
    files_before = {
        partition: (table_dir / partition).names() for partition in reloaded_partitions
    }
    partition_overwrite_writer(df, day_column).parquet(path)
    for partition, files in files_before.items():
        if (table_dir / partition).names() == files:
            overwrite_writer(df.drop(day_column).limit(0)).parquet(
                f"{path}/{partition}"
            )
