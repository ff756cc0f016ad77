"""Cached tokenization of text chunks that can be encoded independently."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreblock.llm.kernels.arrays import distinct
from foreblock.llm.kernels.texts import Spans, Texts

_CACHE_BYTES = 64 << 20
_CACHE_SCHEMA = pa.schema({"chunk": pa.large_binary(), "ids": pa.large_binary()})


class ChunkEncoder:
    """Caches each chunk's token ids within a task, and clears the cache when it exceeds its size limit.

    ``encode`` converts uncached chunks to token ids, packed as little-endian 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]):
        self._encode, self._known = encode, []

    def __call__(self, chunks: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids."""
        if sum(batch.nbytes for batch in self._known) > _CACHE_BYTES:
            self._known = []
        values = chunks.values()
        codes, first_idx = distinct(values)
        packed = Texts.of(self._look_up(values.take(first_idx)).take(codes))
        return packed.offsets[chunks.offsets] // 4, np.frombuffer(packed.data, "<i4")

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct chunks, encoding and caching any misses."""
        cache = pa.Table.from_batches(self._known, _CACHE_SCHEMA)
        match_idx = pc.index_in(cache["chunk"], chunks)
        hit_idx = match_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(chunks)), hit_idx)
        misses = chunks.take(miss_idx)
        batch = pa.record_batch(
            [misses, self._encode(misses.to_numpy(zero_copy_only=False).tolist())],
            _CACHE_SCHEMA,
        )
        self._known.append(batch)
        ids = pa.concat_arrays(
            [*cache["ids"].filter(match_idx.is_valid()).chunks, batch["ids"]]
        )
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))
