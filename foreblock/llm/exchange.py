"""Corpus-wide counting of hashed keys, with roughly one key per word.

Shuffling one row per key would move several times the size of the corpus. Instead, each task pre-aggregates its
keys and shuffles them to their buckets as packed, compressed records.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from foreblock.llm.documents import INTERVALS_TYPE, estimate_column_bytes
from foreblock.llm.kernels.census import KEY_COUNT_DTYPE, KeyCounter
from foreblock.llm.kernels.occurrences import OccurrenceDeduplicator, occurrence_dtype
from foreblock.llm.kernels.parcels import PACKED_RECORDS_SCHEMA, ShuffleRoute
from foreblock.llm.sizing import SizingConfig, estimate_num_groups
from foreblock.session import temporary_settings
from foreblock.sources.workspace import materialize

BYTES_PER_WORD = 6


def settled(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and have Spark clean up its upstream shuffle files."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def group_by_bucket(packed_df: DataFrame, route: ShuffleRoute) -> GroupedData:
    """Group newly packed records by bucket, repacking between shuffle stages if the route has multiple strides."""
    for stride, next_stride in pairwise(route.strides()):
        salted_groups = packed_df.withColumn(
            "lane", pmod(xxhash64("parcel"), lit(stride))
        ).groupBy("bucket", "lane")
        packed_df = salted_groups.applyInArrow(
            _make_repacker(route, next_stride), PACKED_RECORDS_SCHEMA
        )
    return packed_df.groupBy("bucket")


def build_occurrence_deduplicator(
    df: DataFrame,
    key_dtype: str,
    estimated_occurrences: float,
    within_documents: bool,
    sizing: SizingConfig,
) -> OccurrenceDeduplicator:
    """Build a deduplicator sized for ``estimated_occurrences`` keys of the NumPy type ``key_dtype``."""
    num_buckets = estimate_num_groups(
        df.sparkSession, estimated_occurrences, sizing.bucket_records
    )
    return OccurrenceDeduplicator(
        ShuffleRoute(occurrence_dtype(key_dtype), num_buckets, sizing.fan_out),
        within_documents,
        sizing.bucket_records,
    )


def find_duplicate_intervals(
    occurrences: DataFrame, deduplicator: OccurrenceDeduplicator, width: int
) -> DataFrame:
    """Return the maximal ``intervals`` covered by duplicate windows for each ``doc_id`` that has any."""

    def find_duplicates(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return deduplicator.decide(bucket)

    def merge_intervals(bucket: pa.Table) -> pa.Table:
        return deduplicator.merge_losses(width, bucket)

    duplicates = group_by_bucket(occurrences, deduplicator.route).applyInArrow(
        find_duplicates, PACKED_RECORDS_SCHEMA
    )
    return group_by_bucket(duplicates, deduplicator.homeward()).applyInArrow(
        merge_intervals, f"doc_id bigint, intervals {INTERVALS_TYPE}"
    )


def map_with_key_counts(
    docs: DataFrame,
    extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    kernel: Callable[[KeyCounter, pa.Table, pa.Table], pa.Table],
    schema: str,
    bytes_per_key: float,
    sizing: SizingConfig,
) -> DataFrame:
    """Count keys across the corpus, then run ``kernel`` on each block of documents with its keys' global counts.

    ``extract_keys`` returns the ascending row indices and 64-bit hashes of a block's keys. Documents are
    hash-partitioned into blocks by ``doc_id`` and each block emits a key only once, so neither duplicate documents
    nor hot keys cause skew.
    """
    spark = docs.sparkSession
    corpus_bytes = estimate_column_bytes(docs)
    key_route = ShuffleRoute(
        KEY_COUNT_DTYPE,
        estimate_num_groups(spark, corpus_bytes / bytes_per_key, sizing.bucket_records),
        sizing.fan_out,
    )
    block_route = ShuffleRoute(
        KEY_COUNT_DTYPE,
        estimate_num_groups(spark, corpus_bytes, sizing.block_bytes),
        sizing.fan_out,
    )
    counter = KeyCounter(key_route, block_route)
    block_id = pmod(xxhash64("doc_id"), lit(block_route.buckets))
    blocks = docs.select(block_id.alias("block"), "doc_id", "text").groupBy("block")

    def count_block_keys(block_docs: pa.Table) -> pa.Table:
        block_docs = block_docs.sort_by("doc_id")
        row_indices, keys = extract_keys(block_docs)
        return counter.tally(
            block_docs["block"][0].as_py(),
            keys,
            block_docs["doc_id"].to_numpy()[row_indices],
        )

    def aggregate_counts(bucket: pa.Table) -> pa.Table:
        return counter.total(bucket)

    def apply_kernel(block_docs: pa.Table, key_counts: pa.Table) -> pa.Table:
        return kernel(counter, block_docs, key_counts)

    global_counts = settled(
        group_by_bucket(
            blocks.applyInArrow(count_block_keys, PACKED_RECORDS_SCHEMA), key_route
        ).applyInArrow(aggregate_counts, PACKED_RECORDS_SCHEMA)
    )
    return settled(
        blocks.cogroup(group_by_bucket(global_counts, block_route)).applyInArrow(
            apply_kernel, schema
        )
    )


def _make_repacker(route: ShuffleRoute, stride: int) -> Callable[[pa.Table], pa.Table]:
    return lambda table: route.pack(route.unpack(table["parcel"]), stride)
