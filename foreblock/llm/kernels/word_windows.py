"""Kernels for hashing sliding word windows and removing duplicate windows from text."""

import numpy as np
import pyarrow as pa

from foreblock.llm.kernels.arrays import MIX_MULTIPLIERS
from foreblock.llm.kernels.occurrences import OccurrenceDeduplicator
from foreblock.llm.kernels.texts import (
    Texts,
    build_interval_column,
    propagate_nulls,
    read_intervals,
    rolling_hashes,
)


def enter_windows(
    deduplicator: OccurrenceDeduplicator, width: int, docs: pa.RecordBatch
) -> pa.Table:
    """Pass each window's key hash and bucket hash to the deduplicator. A match requires the same key and bucket."""
    words = Texts.of(docs["text"]).words()
    word_hashes = words.hashes()
    row_indices, starts = words.windows(width)
    keys, bucket_hashes = (
        rolling_hashes(word_hashes, width, base)[starts] for base in MIX_MULTIPLIERS
    )
    return deduplicator.enter(
        keys,
        bucket_hashes,
        docs["doc_id"].to_numpy()[row_indices],
        starts - words.offsets[row_indices],
    )


def cut_words(text: pa.Array, intervals: pa.Array) -> tuple:
    """Remove the given word intervals along with their trailing whitespace.

    Returns the cleaned texts, original word counts, removed word counts and merged intervals.
    """
    texts = Texts.of(text)
    words = texts.words()
    row_indices, starts, ends = read_intervals(intervals, words.offsets)
    next_word_starts = np.append(words.starts, len(texts.data))[ends]
    cleaned = texts.without(
        texts.spans(
            words.starts[starts],
            np.minimum(next_word_starts, texts.offsets[row_indices + 1]),
        )
    )
    n_removed = np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64)
    merged_intervals = build_interval_column(row_indices, starts, ends, words.offsets)
    return (
        propagate_nulls(cleaned.values(), text),
        words.counts(),
        n_removed,
        merged_intervals,
    )
