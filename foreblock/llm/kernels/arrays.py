"""NumPy utilities for ragged arrays and their conversion to and from Arrow."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key differs from its previous value, including index 0."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        changed[1:] |= key[1:] != key[:-1]
    return changed.nonzero()[0]


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers. Runs may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def distinct(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values in order of appearance. Return each element's code and each code's first index."""
    if isinstance(values, np.ndarray):
        arrow_type = (
            pa.binary(values.itemsize)
            if values.dtype.kind == "V"
            else pa.from_numpy_dtype(values.dtype)
        )
        values = pa.Array.from_buffers(
            arrow_type, len(values), [None, pa.py_buffer(np.ascontiguousarray(values))]
        )
    codes = pc.dictionary_encode(values).indices.to_numpy()
    return codes, run_starts(np.maximum.accumulate(codes))


def min_per_code(codes: np.ndarray, values: np.ndarray, num_codes: int) -> np.ndarray:
    """Return the minimum value for each code, or the dtype's maximum for codes with no values."""
    minimums = np.full(num_codes, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minimums, codes, np.ascontiguousarray(values))
    return minimums


def merge_intervals(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals per row. Rows must occupy ascending, disjoint ranges of positions."""
    order = np.argsort(starts, kind="stable")
    rows = rows[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(rows), bool)
    is_start[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    return rows[is_start], starts[is_start], max_ends[np.roll(is_start, -1)]


def build_list_column(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def unpack_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flattened values of a list column, treating nulls as empty lists."""
    column = to_contiguous_array(column)
    return (
        lengths_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy()),
        column.flatten(),
    )


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
