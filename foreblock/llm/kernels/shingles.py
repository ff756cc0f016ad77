"""Build word shingle sets and blocking keys (cells). Similar sets are guaranteed to share a cell."""

import numpy as np
import pyarrow as pa
import xxhash

from foreblock.llm.kernels.arrays import (
    distinct,
    build_list_column,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from foreblock.llm.kernels.census import KeyCounter
from foreblock.llm.kernels.texts import Texts, rolling_hashes

SHINGLE_SETS_SCHEMA = """doc_id bigint, n_shingles bigint, shared array<bigint>,
    cells array<struct<cell: bigint, indexed: boolean, remaining: bigint>>, commonness double, digest binary"""


def shingle_keys(width: int, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and 64-bit hashes of each text's distinct shingles.

    A text with at least one word but fewer than ``width`` is padded to a single shingle.
    """
    words = Texts.of(docs["text"]).lowered().words()
    word_counts = words.counts()
    padded_offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    n_windows = np.maximum(np.diff(padded_offsets) - width + 1, 0)
    rows = offsets_to_run_ids(lengths_to_offsets(n_windows))
    shingles = mix64(
        rolling_hashes(word_hashes, width)[
            concat_ranges(padded_offsets[:-1], n_windows)
        ]
    )
    _, first_indices = distinct(shingles + rows.astype(np.uint64))
    return rows[first_indices], shingles[first_indices]


def describe_sets(
    width: int,
    percent: int,
    key_counter: KeyCounter,
    docs: pa.Table,
    lookup_results: pa.Table,
) -> pa.Table:
    """Return each set's size and, unless its unshared shingles rule out any match, its shared shingles and cells.

    Uses prefix filtering (Bayardo, Ma and Srikant, 2007): with shingles sorted by ascending document frequency, two
    similar sets share a shingle in the larger set's probe prefix and the smaller set's shorter index prefix.
    A shingle's cell is the first document containing it, and a set is ``indexed`` in the cells where it can be the
    smaller set. ``remaining`` counts its shingles from the cell's first one onward, an upper bound on the overlap.
    """
    rows, shingles = shingle_keys(width, docs)
    sizes = np.bincount(rows, minlength=len(docs))
    shared_indices, doc_freqs, cells = key_counter.look_up(shingles, lookup_results)
    n_unshared = sizes - np.bincount(rows[shared_indices], minlength=len(docs))
    probe_prefix = sizes * (100 - percent) // 100 + 1 - n_unshared
    index_prefix = sizes * (100 - percent) // (100 + percent) + 1 - n_unshared

    can_match = probe_prefix[rows[shared_indices]] > 0
    rows, shingles, doc_freqs, cells = (
        rows[shared_indices[can_match]],
        shingles[shared_indices[can_match]],
        doc_freqs[can_match],
        cells[can_match],
    )
    order = np.lexsort([shingles, cells, doc_freqs, rows])
    rows, shingles, doc_freqs, cells = (
        rows[order],
        shingles[order],
        doc_freqs[order],
        cells[order],
    )
    offsets = np.searchsorted(rows, np.arange(len(docs) + 1))
    ranks = np.arange(len(rows)) - offsets[rows]

    prefix_indices = np.flatnonzero(ranks < probe_prefix[rows])
    entries = prefix_indices[
        distinct(
            distinct(cells[prefix_indices])[0] * np.int64(len(docs))
            + rows[prefix_indices]
        )[1]
    ]
    indexed = ranks[entries] < index_prefix[rows[entries]]
    remaining = offsets[rows[entries] + 1] - entries
    memberships = pa.StructArray.from_arrays(
        [cells[entries], indexed, remaining], ["cell", "indexed", "remaining"]
    )
    fully_shared = (n_unshared == 0) & (sizes > 0)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) if may_have_duplicates else None
        for start, end, may_have_duplicates in zip(offsets, offsets[1:], fully_shared)
    ]
    columns = {
        "doc_id": docs["doc_id"],
        "n_shingles": sizes,
        "shared": build_list_column(offsets, shingles.view(np.int64)),
        "cells": build_list_column(np.searchsorted(entries, offsets), memberships),
        "commonness": np.bincount(rows, np.log(doc_freqs), len(docs))
        / np.maximum(sizes, 1),
        "digest": pa.array(digests, pa.binary()),
    }
    return pa.table(columns)
