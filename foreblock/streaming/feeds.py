"""Streaming sources over directories of Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foreblock.sources.filesystem import Location

DEFAULT_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in ``source_dir`` as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)


def replay_as_stream(
    df: DataFrame, landing_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay a static DataFrame as a stream by writing it to a new directory as ``num_batches`` or more files."""
    spark = df.sparkSession
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        landing_dir
    )
    return read_parquet_stream(
        spark, landing_dir, df.schema, files_per_batch(spark, landing_dir, num_batches)
    )


def files_per_batch(
    spark: SparkSession, source_dir: str, num_batches: int = DEFAULT_BATCHES
) -> int:
    """Return the batch size that splits the files currently in ``source_dir`` into about ``num_batches`` batches."""
    return max(
        1, math.ceil(len(Location(spark, source_dir).data_files()) / num_batches)
    )
