"""Store a tokenized corpus as seekable Zstandard files, with random access to individual documents.

Each document is an independent, checksummed frame, and each file ends with a seek table. The ``tokens-*.zst`` files
are range-partitioned by ascending ``doc_id``, so decompressing them in name order yields the full token stream.
The ``manifest`` Parquet table describes them. It is written last, and only the files it lists are ever read.

Executors open the files through PyArrow, which supports local and mounted directories, HDFS, S3 and GCS.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from foreblock.llm.documents import drop_null_ids, estimate_column_bytes
from foreblock.llm.exchange import settled
from foreblock.llm.kernels.arrays import concat_ranges, run_starts
from foreblock.llm.kernels.token_shards import (
    FILES_SCHEMA,
    STORED_DOCUMENTS_SCHEMA,
    token_id_width,
    read_shard,
    write_shard,
)
from foreblock.llm.mapping import map_partitions
from foreblock.llm.sizing import estimate_num_groups
from foreblock.session import parallelism
from foreblock.sources.filesystem import Location
from foreblock.sources.tables import read_parquet

TEXT_BYTES_PER_FILE = 256 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
    compression_level: int = 3,
) -> None:
    """Tokenize each row's full ``text`` with a ``tokenizers`` JSON file, append ``end_id``, and write the token ids.

    ``folder`` must be new or empty. Null text is treated as empty and stored as just ``end_id``. Every row is
    written: rows with the same ``doc_id`` are ordered by text hash, and null ids sort last. Empty input produces
    an empty manifest.
    """
    spark = docs.sparkSession
    output_dir = Location(docs.sparkSession, folder)
    if output_dir.count_entries():
        raise FileExistsError(f"{folder} is not empty")
    output_dir.create_folder()
    uri = _to_arrow_uri(output_dir)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    id_width = token_id_width(tokenizer_json, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return write_shard(
            uri,
            TaskContext.get().partitionId(),
            batches,
            tokenizer_json,
            end_id,
            id_width,
            compression_level,
        )

    keyed_docs = docs.select(
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
        xxhash64("text").alias("tie"),
    )
    # Use as few files as the size target and core count allow: longer tasks get more word cache hits.
    num_files = estimate_num_groups(
        spark,
        estimate_column_bytes(keyed_docs),
        text_bytes_per_file,
        spark.sparkContext.defaultParallelism,
    )
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    sorted_docs = keyed_docs.repartitionByRange(
        num_files, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    manifest = settled(map_partitions(sorted_docs, write_partition, FILES_SCHEMA))
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest.withColumn("start", token_offset).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file``, with its document id range, sizes and ``start`` token offset in the corpus."""
    return read_parquet(spark, f"{folder}/manifest", f"{FILES_SCHEMA}, start bigint")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents as ``doc_id``, ``start`` (the token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A checksum mismatch in any frame fails the job.
    """
    uri = _to_arrow_uri(Location(spark, folder))
    manifest = read_manifest(spark, folder).select("file", "start")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_shard(uri, entry["file"], entry["start"])

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, STORED_DOCUMENTS_SCHEMA
    )


def read_documents(requested_ids: DataFrame, folder: str) -> DataFrame:
    """Return the :func:`read_token_files` rows whose ``doc_id`` is in ``requested_ids``, reading only their frames.

    Null and unknown ids are ignored. Ids are mapped to files using the manifest's ranges, which are copied to
    every task at a cost of 28 bytes per file.
    """
    spark = requested_ids.sparkSession
    uri = _to_arrow_uri(Location(spark, folder))
    manifest = read_manifest(spark, folder).dropna().toArrow().sort_by("file")
    file_ids, offsets, min_doc_ids, max_doc_ids = (
        manifest[name].to_numpy()
        for name in ("file", "start", "first_doc_id", "last_doc_id")
    )

    def map_ids_to_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            first_indices = np.searchsorted(max_doc_ids, doc_ids)
            file_counts = np.searchsorted(min_doc_ids, doc_ids, "right") - first_indices
            indices = concat_ranges(first_indices, file_counts)
            yield pa.record_batch(
                {
                    "file": file_ids[indices],
                    "start": offsets[indices],
                    "doc_id": doc_ids.repeat(file_counts),
                }
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_file_ids, batch_offsets, doc_ids = (
                column.to_numpy() for column in batch.columns
            )
            for start, end in pairwise([*run_starts(batch_file_ids), len(batch)]):
                yield from read_shard(
                    uri, batch_file_ids[start], batch_offsets[start], doc_ids[start:end]
                )

    distinct_ids = drop_null_ids(
        requested_ids.select(col("doc_id").cast("bigint"))
    ).distinct()
    requests = distinct_ids.mapInArrow(
        map_ids_to_files, "file int, start bigint, doc_id bigint"
    )
    requests_by_file = requests.repartition(
        max(1, min(len(manifest), parallelism(spark))), "file"
    )
    return requests_by_file.sortWithinPartitions("file", "doc_id").mapInArrow(
        read_partition, STORED_DOCUMENTS_SCHEMA
    )


def _to_arrow_uri(folder: Location) -> str:
    """Convert a folder location to a PyArrow-compatible URI."""
    return quote(re.sub("^s3[an]:", "s3:", folder.qualified()), safe="/:@")
