"""Content-based sharding of byte windows, and per-shard detection of windows duplicated from earlier documents."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from foreblock.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    to_contiguous_array,
    distinct,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_starts,
    run_sums,
)
from foreblock.llm.kernels.census import KeyCounter
from foreblock.llm.kernels.occurrences import OccurrenceDeduplicator
from foreblock.llm.kernels.suffix_array import compute_permuted_lcp, build_suffix_array
from foreblock.llm.kernels.texts import (
    Spans,
    Texts,
    sliding_uint64,
    build_interval_column,
    read_intervals,
)

PASSAGES_SCHEMA = "doc_id bigint, start int, size int, source bigint, passage binary"
SHARD_MATCHES_SCHEMA = "doc_id bigint, start int, end int, undecided binary"
MIN_WIDTH = 8

_WINDOW_BATCH_SIZE = 1 << 15


def anchor_keys(width: int, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and anchor of each run of windows with the same anchor."""
    rows, _, _, anchors = _anchor_runs(Texts.of(docs["text"]), width)
    return rows, anchors


def shared_passages(
    width: int, split_bytes: int, counter: KeyCounter, docs: pa.Table, totals: pa.Table
) -> pa.Table:
    """Extract runs of windows whose anchors are shared across documents and first occur in the same ``source``.

    Runs are split about every ``split_bytes`` bytes, so that a very long text can be spread across shards.
    """
    texts = Texts.of(docs["text"])
    rows, starts, ends, anchors = _anchor_runs(texts, width)
    shared, _, sources = counter.look_up(anchors, totals)
    rows = rows[shared]
    starts = starts[shared]
    ends = ends[shared]
    is_start = np.ones(len(shared), bool)
    is_start[1:] = (starts[1:] != ends[:-1]) | (sources[1:] != sources[:-1])
    is_start[run_starts((starts - texts.offsets[rows]) // split_bytes)] = True
    rows = rows[is_start]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)] + width - 1
    columns = {
        "doc_id": docs["doc_id"].take(rows),
        "start": (starts - texts.offsets[rows]).astype(np.int32),
        "size": (ends - starts).astype(np.int32),
        "source": sources[is_start],
        "passage": _extract_substrings(texts, starts, ends),
    }
    return pa.table(columns)


def search_shard(width: int, shard: pa.Table) -> pa.Table:
    """Find the spans covered by windows that also occur under a smaller ``doc_id`` in this shard.

    For passages of a ``divided`` source, append the spans of all other windows, with their bytes in ``undecided``.
    """
    shard = shard.sort_by("doc_id")
    passages = Texts.of(shard["passage"])
    doc_ids = shard["doc_id"].to_numpy()
    codes, first_idx = distinct(to_contiguous_array(shard["passage"]))
    unique = Texts.of(shard["passage"].take(first_idx))
    min_doc_ids = _min_doc_id_per_window(unique, doc_ids[first_idx], width)

    rows, starts = _enumerate_windows(passages, width)
    is_dup = (
        min_doc_ids[starts + (unique.offsets[codes] - passages.offsets[:-1])[rows]]
        < doc_ids[rows]
    )
    shifts = shard["start"].to_numpy() - passages.offsets[:-1]

    def build_spans(mask: np.ndarray, undecided: bool) -> pa.Table:
        idx, begins, ends = merge_intervals(rows[mask], starts[mask], starts[mask] + 1)
        ends = ends + width - 1
        columns = {
            "doc_id": doc_ids[idx],
            "start": (begins + shifts[idx]).astype(np.int32),
            "end": (ends + shifts[idx]).astype(np.int32),
            "undecided": (
                _extract_substrings(passages, begins, ends)
                if undecided
                else pa.nulls(len(idx), pa.binary())
            ),
        }
        return pa.table(columns)

    return pa.concat_tables(
        [
            build_spans(is_dup, False),
            build_spans(shard["divided"].to_numpy()[rows] > is_dup, True),
        ]
    )


def enter_undecided(
    deduper: OccurrenceDeduplicator, width: int, matches: pa.RecordBatch
) -> pa.Table:
    """Pack every window of the undecided spans for global deduplication, keyed by its bytes."""
    spans = Texts.of(matches["undecided"])
    all_rows, all_starts = _enumerate_windows(spans, width)
    doc_ids = matches["doc_id"].to_numpy()
    shifts = matches["start"].to_numpy() - spans.offsets[:-1]
    windows = sliding_window_view(spans.translated(), width)
    packed = []
    for batch in np.array_split(
        np.arange(len(all_rows)),
        1 + len(all_rows) * width // (8 * deduper.records_at_once),
    ):
        rows, starts = all_rows[batch], all_starts[batch]
        hashes = Spans(spans.data, starts, starts + width, spans.offsets).hashes()
        keys = windows[starts].view(f"V{width}").ravel()
        packed.append(deduper.enter(keys, hashes, doc_ids[rows], starts + shifts[rows]))
    return pa.concat_tables(packed)


def cut_bytes(text: pa.Array, intervals: pa.Array) -> tuple:
    """Remove byte intervals. Return the remaining text, original size, removed size and merged intervals."""
    texts = Texts.of(text)
    rows, starts, ends = read_intervals(intervals, texts.offsets)
    removed = texts.spans(starts, ends)
    merged = build_interval_column(rows, starts, ends, texts.offsets)
    return (
        texts.without(removed).values(),
        texts.lengths(),
        run_sums(ends - starts, removed.offsets),
        merged,
    )


def _min_doc_id_per_window(
    passages: Texts, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """For each position, return the smallest ``doc_id`` that contains the window starting there."""
    suffix_array = build_suffix_array(passages.data)
    is_start = compute_permuted_lcp(passages.data, suffix_array)[suffix_array] < width
    rows, starts = _enumerate_windows(passages, width)
    ids = np.full(len(suffix_array), np.iinfo(np.int64).max)
    ids[starts] = doc_ids[rows]
    ids[suffix_array] = np.minimum.reduceat(
        ids[suffix_array], np.flatnonzero(is_start)
    )[np.cumsum(is_start) - 1]
    return ids


def _anchor_runs(texts: Texts, width: int) -> tuple[np.ndarray, ...]:
    """Group consecutive window starts by anchor. Return each run's row, start, exclusive end and anchor."""
    last_starts = texts.offsets[1:] - width
    is_text_start = np.zeros(len(texts.data) + 1, bool)
    is_text_start[texts.offsets] = True
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for pos in range(0, len(texts.data) - width + 1, _WINDOW_BATCH_SIZE):
        hashes = _compute_anchors(
            texts.data[pos : pos + _WINDOW_BATCH_SIZE + width - 1], width
        )
        boundaries = np.flatnonzero(
            np.append(True, hashes[1:] != hashes[:-1])
            | is_text_start[pos : pos + len(hashes)]
        )
        starts.append(pos + boundaries)
        anchors.append(mix64(hashes[boundaries]))
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    rows = offsets_to_run_ids(np.searchsorted(starts, texts.offsets))
    ends = np.minimum(np.append(starts, len(texts.data))[1:], last_starts[rows] + 1)
    in_bounds = starts < ends
    return rows[in_bounds], starts[in_bounds], ends[in_bounds], anchors[in_bounds]


def _compute_anchors(data: bytes, width: int) -> np.ndarray:
    """Compute each window's anchor (minimizer): the minimum hash of its substrings of about two thirds its width."""
    length = max(MIN_WIDTH, width // 12 * 8)
    words = sliding_uint64(data) * MIX_MULTIPLIERS[0]
    words ^= words >> np.uint64(32)
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in range(0, length, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    covered, num_substrings = 1, width - length + 1
    while covered < num_substrings:
        step = min(covered, num_substrings - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _enumerate_windows(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(texts.lengths() - width + 1, 0)
    return offsets_to_run_ids(lengths_to_offsets(counts)), concat_ranges(
        texts.offsets[:-1], counts
    )


def _extract_substrings(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [texts.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
