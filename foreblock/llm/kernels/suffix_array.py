"""Build suffix arrays with SA-IS induced sorting (Nong, Zhang and Chan, 2009), and their permuted LCP arrays."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from foreblock.llm.kernels.arrays import lengths_to_offsets, concat_ranges, run_starts

_UNFILLED = -1
_MIN_VECTORIZED_RUN = 48
_SCALAR_STEPS = 128
_COMPARE_BATCH_BYTES = 1 << 20


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    symbols[:-1] = np.frombuffer(data, np.uint8)
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def compute_permuted_lcp(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in ``suffix_array``, indexed by start position.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining, irreducible values require a comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    symbols = np.frombuffer(data + bytes(size + 1), np.uint8)
    predecessor = np.full(size, size, np.int32)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    positions = np.arange(size, dtype=np.int32)
    is_reducible = (
        (positions > 0)
        & (predecessor > 0)
        & (predecessor < size)
        & (symbols[positions - 1] == symbols[predecessor - 1])
    )
    match_ends = positions.copy()
    pending = np.flatnonzero(~is_reducible)
    matched = 0
    while len(pending):
        width = min(size, max(8, min(matched, _COMPARE_BATCH_BYTES // len(pending))))
        windows = sliding_window_view(symbols, width)
        mismatches = np.ones((len(pending), width + 1), bool)
        np.not_equal(
            windows[pending + matched],
            windows[predecessor[pending] + matched],
            out=mismatches[:, :-1],
        )
        lcp = np.minimum(
            matched + mismatches.argmax(axis=1),
            size - np.maximum(pending, predecessor[pending]),
        )
        match_ends[pending] = pending + lcp
        matched += width
        pending = pending[lcp == matched]
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes recursively with SA-IS. ``symbols`` must end with a unique zero sentinel."""
    size = len(symbols)
    bucket_offsets = lengths_to_offsets(np.bincount(symbols))
    if np.diff(bucket_offsets).max() == 1:
        suffix_array = np.empty(size, np.int32)
        suffix_array[bucket_offsets[symbols]] = np.arange(size)
        return suffix_array
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] > is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    initial_order = _induced_sort(
        symbols,
        is_s_type,
        bucket_offsets,
        lms_positions[np.argsort(symbols[lms_positions])],
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    names = _name_lms_substrings(symbols, lms_positions, lms_order)
    return _induced_sort(
        symbols, is_s_type, bucket_offsets, lms_positions[_sort_suffixes(names)]
    )


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next). A run of equal symbols takes its last one's type."""
    starts = run_starts(symbols)
    run_is_s_type = np.append(np.diff(symbols[starts]) > 0, True)
    return np.repeat(run_is_s_type, np.diff(starts, append=len(symbols)))


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS (leftmost S-type) substring by its dense rank, so equal substrings share a name."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    positions = concat_ranges(starts[same_length], lengths[same_length])
    mismatches = (
        symbols[positions]
        != symbols[
            positions
            + np.repeat(
                starts[same_length - 1] - starts[same_length], lengths[same_length]
            )
        ]
    )
    is_new = np.ones(len(starts), bool)
    is_new[same_length] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(lengths[same_length])[:-1]
    )
    names = np.empty(len(starts), np.int32)
    names[lms_order] = np.cumsum(is_new) - 1
    return names


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    bucket_offsets: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Starting from the LMS suffixes, induce L-type suffixes left to right, then S-type suffixes right to left."""
    l_type_counts = np.bincount(symbols[~is_s_type], minlength=len(bucket_offsets) - 1)
    sub_bucket_sizes = np.column_stack(
        [l_type_counts, np.diff(bucket_offsets) - l_type_counts]
    ).ravel()
    is_l_slot = np.repeat(np.arange(len(sub_bucket_sizes)) % 2 == 0, sub_bucket_sizes)
    previous_symbols = np.roll(symbols, 1)
    previous_is_s_type = np.roll(is_s_type, 1)

    # Position 0 has no predecessor, so it is a safe placeholder for the slots that this pass leaves empty.
    suffix_array = is_l_slot * np.int32(_UNFILLED)
    _append_to_buckets(
        suffix_array,
        bucket_offsets[:-1] + l_type_counts,
        symbols[lms_positions],
        lms_positions,
    )
    _induction_pass(
        suffix_array, bucket_offsets[:-1].copy(), previous_symbols * ~previous_is_s_type
    )

    reversed_array = np.where(is_l_slot, suffix_array, _UNFILLED)[::-1].copy()
    reversed_array[-1] = suffix_array[0]
    _induction_pass(
        reversed_array,
        len(suffix_array) - bucket_offsets[1:],
        previous_symbols * previous_is_s_type,
    )
    return reversed_array[::-1]


def _induction_pass(
    suffix_array: np.ndarray, heads: np.ndarray, previous_symbols: np.ndarray
) -> None:
    """Scan ``suffix_array``, appending each preceding position to its bucket in ``previous_symbols`` (0 to skip).

    All slots up to the next unfilled one are final, so they are processed as one vectorized batch. Runs of a single
    symbol fill one slot at a time, so a scalar loop is faster for them.
    """
    slots = memoryview(suffix_array)
    next_free = memoryview(heads)
    previous_symbol_view = memoryview(previous_symbols)
    cursor, lookahead = 0, _SCALAR_STEPS
    while cursor < len(suffix_array):
        batch = suffix_array[cursor : cursor + lookahead]
        gap = batch.argmin()
        if batch[gap] == _UNFILLED:
            batch = batch[:gap]
        lookahead = 2 * len(batch) + 8 * _SCALAR_STEPS
        if len(batch) < _MIN_VECTORIZED_RUN:
            for position in slots[cursor : cursor + _SCALAR_STEPS]:
                if symbol := previous_symbol_view[position]:
                    slots[next_free[symbol]] = position - 1
                    next_free[symbol] += 1
            cursor += _SCALAR_STEPS
        else:
            bucket_ids = previous_symbols.take(batch)
            active_indices = bucket_ids.nonzero()[0]
            sort_keys = (
                bucket_ids[active_indices].astype(np.int64) << 32 | active_indices
            )
            sort_keys.sort()
            _append_to_buckets(
                suffix_array, heads, sort_keys >> 32, batch[sort_keys & 0xFFFFFFFF] - 1
            )
            cursor += len(batch)


def _append_to_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    bucket_ids: np.ndarray,
    positions: np.ndarray,
) -> None:
    """Write positions at their bucket heads and advance the heads. The input must be sorted by bucket id."""
    starts = run_starts(bucket_ids)
    counts = np.concatenate([starts[1:], [len(bucket_ids)]]) - starts
    unique_buckets = bucket_ids[starts]
    suffix_array[
        (heads[unique_buckets] - starts).repeat(counts) + np.arange(len(bucket_ids))
    ] = positions
    heads[unique_buckets] += counts
