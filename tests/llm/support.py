"""Helpers for building document DataFrames and collecting results."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from foreblock.llm.sizing import SizingConfig
from tests.llm.brute_force import Corpus

# Limits low enough that small tables exercise the code paths for large corpora and skewed groups.
TINY_SIZING = SizingConfig(
    block_bytes=30_000,
    bucket_records=3000,
    fan_out=3,
    shard_bytes=3000,
    cell_sets=8,
    tile_sets=20,
    tile_shingles=4000,
)
SIZINGS = {"ordinary": SizingConfig(), "tiny": TINY_SIZING}


def documents(spark: SparkSession, corpus: Corpus | list[tuple]) -> DataFrame:
    rows = list(corpus.items() if isinstance(corpus, dict) else corpus)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict indexed by the ``key`` column, asserting that keys are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def pairs(intervals: list[dict]) -> list[tuple[int, int]]:
    return [(interval["start"], interval["end"]) for interval in intervals]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_corpus(data_dir: str) -> Corpus:
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
