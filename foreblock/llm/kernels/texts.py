"""Text columns stored as a contiguous UTF-8 buffer, and spans (such as words) over that buffer."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreblock.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    to_contiguous_array,
    build_list_column,
    unpack_list_column,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_starts,
    run_sums,
)

SLICE_BYTES = 4 << 20


def byte_table(func: Callable[[int], int]) -> bytes:
    return bytes(func(byte) for byte in range(256))


NOT_WHITE_SPACE = byte_table(lambda byte: byte not in b" \t\n\v\f\r")
ALPHANUMERIC = byte_table(lambda byte: byte >= 0x80 or chr(byte).isalnum())


class Spans:
    """Sorted, disjoint byte ranges in a buffer. Text ``i`` contains the spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ):
        self.data = data
        self.starts = starts
        self.ends = ends
        self.offsets = offsets

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def values(self) -> pa.Array:
        """Return the bytes of each span."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return (
            Texts(self.data, boundaries)
            .values()
            .take(np.arange(0, len(boundaries) - 1, 2))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span. All spans must be non-empty."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(
                chunks[starts]
                << (8 * np.maximum(8 - (ends - starts), 0)).astype(np.uint64)
            )

        hashes = (
            hash_chunks(self.starts, self.ends)
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_extra_chunks)
        chunk_idx = concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        np.add.at(
            hashes,
            span_idx,
            mix64(
                hash_chunks(self.starts[span_idx] + 8 * chunk_idx, self.ends[span_idx])
                + chunk_idx.astype(np.uint64)
            ),
        )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first span index of each sliding window of ``width`` spans within a text."""
        counts = np.maximum(self.counts() - width + 1, 0)
        return offsets_to_run_ids(lengths_to_offsets(counts)), concat_ranges(
            self.offsets[:-1], counts
        )


class Texts:
    """Texts packed into one buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: bytes, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column, treating nulls as empty texts."""
        array = to_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
        if not len(array):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def values(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def translated(self, table: bytes | None = None) -> np.ndarray:
        """Map each byte through a :func:`byte_table`, or return the raw bytes if no table is given."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, alphabet: bytes = NOT_WHITE_SPACE) -> Spans:
        """Tokenize into maximal runs of bytes that map to true in ``alphabet``, a :func:`byte_table`."""
        in_word = self.translated(alphabet).view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        return self.spans(
            np.flatnonzero(in_word > continues_word[:-1]),
            np.flatnonzero(in_word > continues_word[1:]) + 1,
        )

    def split(self, split_before: np.ndarray) -> Spans:
        """Split the whole buffer at the start of each text and wherever ``split_before`` is true."""
        is_boundary = np.append(split_before, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return self.spans(boundaries[:-1], boundaries[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, removed: Spans) -> "Texts":
        gaps = zip(
            [0, *removed.ends.tolist()], [*removed.starts.tolist(), len(self.data)]
        )
        lengths = self.lengths() - run_sums(
            removed.ends - removed.starts, removed.offsets
        )
        return Texts(
            b"".join(self.data[start:end] for start, end in gaps),
            lengths_to_offsets(lengths),
        )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end of the buffer."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def rolling_hashes(
    tokens: np.ndarray, width: int, base: np.uint64 = MIX_MULTIPLIERS[0]
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each window of ``width`` tokens: a polynomial in an odd base, modulo 2^64.

    Each hash comes from the difference of two prefix sums, so the cost is independent of ``width``.
    """
    powers = np.full(len(tokens), base).cumprod()
    inverse_powers = np.full(
        len(tokens), pow(int(base), -1, 1 << 64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 :]


def read_intervals(column: pa.Array, row_offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge lists of row-relative ``(start, end)`` intervals and return row indices with absolute starts and ends."""
    offsets, intervals = unpack_list_column(column)
    row_indices = offsets_to_run_ids(offsets)
    starts, ends = (
        intervals.field(name).to_numpy() + row_offsets[row_indices]
        for name in ("start", "end")
    )
    return merge_intervals(row_indices, starts, ends)


def build_interval_column(
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    row_offsets: np.ndarray,
) -> pa.ListArray:
    """Build row-relative intervals, inverting :func:`read_intervals`. ``row_offsets`` must end with the total length."""
    bounds = [
        (positions - row_offsets[row_indices]).astype(np.int32)
        for positions in (starts, ends)
    ]
    intervals = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return build_list_column(
        np.searchsorted(row_indices, np.arange(len(row_offsets))), intervals
    )


def propagate_nulls(values: pa.Array, source: pa.Array) -> pa.Array:
    return pc.if_else(source.is_valid(), values, None) if source.null_count else values


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each slice holds about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
        n_slices = max(1, round(offsets[-1] / SLICE_BYTES))
        slice_starts = run_starts(offsets[:-1] * n_slices // (offsets[-1] + 1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
