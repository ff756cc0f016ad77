"""Exact substring deduplication across documents, using suffix arrays.

Rather than building one suffix array over the corpus, text is sharded by content so that identical windows are
co-located:

1. A window's *anchor* is the minimum hash of its substrings, and its *source* is the first document with that anchor.
   Identical windows have the same source. A window whose anchor is unique to its document can't be a duplicate.
2. Consecutive windows with the same source form a passage, and passages are sharded by source. A copied paragraph is
   therefore shuffled as a unit to the shard that holds the original.
3. Each shard builds a suffix array by induced sorting. The permuted longest common prefix (PLCP) array delimits groups
   of identical windows, in which all but those from the smallest ``doc_id`` are duplicates.
4. A source that is too large for one shard is split. The first occurrences from each split are then repartitioned by
   window content and deduplicated in a second pass.

Hashes are used only for partitioning. Matches compare the actual bytes, so the result is exact.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from foreblock.llm.documents import INTERVALS_TYPE, drop_null_ids, deduplicate_by_id
from foreblock.llm.exchange import (
    build_occurrence_deduplicator,
    find_duplicate_intervals,
    settled,
    map_with_key_counts,
)
from foreblock.llm.kernels.byte_windows import (
    SHARD_MATCHES_SCHEMA,
    MIN_WIDTH,
    PASSAGES_SCHEMA,
    anchor_keys,
    cut_bytes,
    enter_undecided,
    search_shard,
    shared_passages,
)
from foreblock.llm.kernels.parcels import PACKED_RECORDS_SCHEMA
from foreblock.llm.mapping import map_columns, map_slices
from foreblock.llm.sizing import SizingConfig, estimate_num_groups
from foreblock.operators.skew import broadcast_if_small
from foreblock.session import parallelism

WINDOW_BYTES = 50

_ROW_OVERHEAD_BYTES = 64


def remove_repeated_bytes(
    docs: DataFrame, width: int = WINDOW_BYTES, sizing: SizingConfig = SizingConfig()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``width``-byte window that also occurs in a smaller ``doc_id``.

    Windows are matched against the original input and never span documents. Duplicates within a document are kept.

    Returns ``doc_id``, the ``kept`` bytes, ``n_bytes`` before removal, ``n_removed``, and ``removed``: the maximal
    removed byte ranges, as zero-based, half-open intervals. An interval may end inside a multi-byte character,
    which is why ``kept`` is binary.

    Null text is treated as empty. Rows are deduplicated by ``doc_id``, keeping the maximum text. Rows with a null id
    are excluded from matching and keep their full text. Empty input returns an empty result.
    """
    if width < MIN_WIDTH:
        raise ValueError(f"a window has at least {MIN_WIDTH} bytes")
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text")).drop("box")
    key_fn = partial(anchor_keys, width)
    passage_fn = partial(shared_passages, width, sizing.shard_bytes)
    passages = map_with_key_counts(
        drop_null_ids(unique_docs),
        key_fn,
        passage_fn,
        PASSAGES_SCHEMA,
        bytes_per_key=width / 6,
        sizing=sizing,
    )
    matches = settled(_search_shards(passages, width, sizing))
    # The intervals table grows with the corpus, so never broadcast it.
    with_intervals = unique_docs.join(
        settled(_find_repeated_intervals(matches, width, sizing)).hint("merge"),
        "doc_id",
        "left",
    )
    schema = f"kept binary, n_bytes bigint, n_removed bigint, removed {INTERVALS_TYPE}"
    return map_columns(
        with_intervals, cut_bytes, ["text", "intervals"], schema, ["doc_id"]
    )


def _search_shards(passages: DataFrame, width: int, sizing: SizingConfig) -> DataFrame:
    """Shard passages by source and search each shard for duplicate windows.

    Small sources share shards. A source larger than the mean shard size is split across dedicated shards.
    """
    spark = passages.sparkSession
    size_bytes = F.sum(col("size") + _ROW_OVERHEAD_BYTES)
    total_bytes = passages.agg(size_bytes).first()[0] or 1
    num_shards = estimate_num_groups(spark, total_bytes, sizing.shard_bytes)
    split_counts = passages.groupBy("source").agg(
        ceil(size_bytes / (total_bytes / num_shards)).alias("parts")
    )
    with_splits = passages.join(
        broadcast_if_small(split_counts.filter(col("parts") > 1)), "source", "left"
    )

    is_split = col("parts").isNotNull()
    salted_shard = xxhash64("source", pmod(xxhash64("doc_id", "start"), col("parts")))
    shard = when(is_split, salted_shard).otherwise(
        pmod(xxhash64("source"), lit(num_shards))
    )
    sharded = with_splits.select(
        shard.alias("shard"), is_split.alias("divided"), "doc_id", "start", "passage"
    )

    def find_matches(table: pa.Table) -> pa.Table:
        return search_shard(width, table)

    return (
        sharded.repartition(min(num_shards, parallelism(spark)), "shard")
        .groupBy("shard")
        .applyInArrow(find_matches, SHARD_MATCHES_SCHEMA)
    )


def _find_repeated_intervals(
    matches: DataFrame, width: int, sizing: SizingConfig
) -> DataFrame:
    """Collect each document's duplicate intervals, both within shards and across the shards of split sources."""
    confirmed = matches.filter(col("undecided").isNull())
    duplicates = confirmed.select(
        "doc_id", array(struct("start", "end")).alias("intervals")
    )
    candidates = matches.filter(col("undecided").isNotNull())
    if num_windows := candidates.agg(
        F.sum(col("end") - col("start") - width + 1)
    ).first()[0]:
        deduplicator = build_occurrence_deduplicator(
            candidates,
            f"V{width}",
            num_windows * width / 8,
            within_documents=False,
            sizing=sizing,
        )
        packed_records = map_slices(
            candidates,
            partial(enter_undecided, deduplicator, width),
            "undecided",
            PACKED_RECORDS_SCHEMA,
        )
        duplicates = duplicates.unionByName(
            find_duplicate_intervals(packed_records, deduplicator, width)
        )
    return duplicates.groupBy("doc_id").agg(
        flatten(collect_list("intervals")).alias("intervals")
    )
