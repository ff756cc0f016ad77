"""Substring deduplication using Rabin-Karp hashes of sliding word windows.

Each task hashes its windows and deduplicates them locally. First occurrences are then shuffled to hash buckets and
deduplicated against the rest of the corpus. Each document's duplicate windows are merged into maximal intervals.

Windows are compared by a 64-bit key within a bucket chosen by a second hash. Bucket size stays constant as the corpus
grows, so the collision probability per window stays below one in 10^13.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foreblock.llm.documents import (
    INTERVALS_TYPE,
    drop_null_ids,
    deduplicate_by_id,
    estimate_column_bytes,
    unnest_metadata,
)
from foreblock.llm.exchange import (
    BYTES_PER_WORD,
    build_occurrence_deduplicator,
    find_duplicate_intervals,
    settled,
)
from foreblock.llm.kernels.parcels import PACKED_RECORDS_SCHEMA
from foreblock.llm.kernels.word_windows import cut_words, enter_windows
from foreblock.llm.mapping import map_columns, map_slices
from foreblock.llm.sizing import SizingConfig

WINDOW_WORDS = 20


def remove_repeated_windows(
    docs: DataFrame, width: int = WINDOW_WORDS, sizing: SizingConfig = SizingConfig()
) -> DataFrame:
    """Remove all words covered by a ``width``-word window that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by ``doc_id``, then
    by position. Duplicates are detected on the original input and may overlap their earlier occurrence.

    Returns ``doc_id``, the remaining ``text`` with whitespace preserved, ``n_words`` before removal, ``n_removed``,
    and ``removed``: the merged intervals of word indices, zero-based and end-exclusive.

    Null text counts as zero words and stays null. Rows are deduplicated by ``doc_id``, keeping the greatest text.
    Rows with a null id are excluded from matching and keep their full text. Empty input produces an empty result.
    """
    return _remove_duplicate_spans(docs.select("doc_id", "text"), width, sizing).drop(
        "box"
    )


def without_repeated_windows(
    docs: DataFrame, width: int = WINDOW_WORDS, sizing: SizingConfig = SizingConfig()
) -> DataFrame:
    """Apply :func:`remove_repeated_windows`, preserving all columns and dropping documents with every word removed."""
    is_modified = col("n_removed") > 0
    deduped_df = _remove_duplicate_spans(docs, width, sizing).filter(
        ~is_modified | (col("n_removed") < col("n_words"))
    )
    return unnest_metadata(deduped_df, docs, is_modified)


def _remove_duplicate_spans(
    docs: DataFrame, width: int, sizing: SizingConfig
) -> DataFrame:
    if width < 1:
        raise ValueError("a window has at least one word")
    unique_docs = deduplicate_by_id(docs)
    texts = drop_null_ids(unique_docs).select("doc_id", "text")
    deduplicator = build_occurrence_deduplicator(
        texts,
        "u8",
        estimate_column_bytes(texts) / BYTES_PER_WORD,
        within_documents=True,
        sizing=sizing,
    )
    windows = map_slices(
        texts,
        partial(enter_windows, deduplicator, width),
        "text",
        PACKED_RECORDS_SCHEMA,
    )
    # The intervals grow with the corpus, so use a sort-merge join instead of broadcasting them.
    joined_df = unique_docs.join(
        settled(find_duplicate_intervals(windows, deduplicator, width)).hint("merge"),
        "doc_id",
        "left",
    )
    schema = f"text string, n_words bigint, n_removed bigint, removed {INTERVALS_TYPE}"
    return map_columns(
        joined_df, cut_words, ["text", "intervals"], schema, ["doc_id", "box"]
    )
