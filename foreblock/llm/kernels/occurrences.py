"""Corpus-wide deduplication that separates each key's first occurrence from its later duplicates."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foreblock.llm.kernels.arrays import (
    distinct,
    min_per_code,
    build_list_column,
    mix64,
    run_starts,
)
from foreblock.llm.kernels.parcels import ShuffleRoute

DUPLICATE_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("bucket", "u4")])


def occurrence_dtype(key_dtype: str) -> np.dtype:
    return np.dtype(
        [
            ("key", key_dtype),
            ("doc_id", "i8"),
            ("start", "i4"),
            ("bucket", "u4"),
            ("settled", "?"),
        ]
    )


class OccurrenceDeduplicator(NamedTuple):
    """Flags occurrences whose key appears in a smaller ``doc_id`` or, if ``within_documents``, earlier in the same one.

    A duplicate within any subset is also a duplicate globally, so subsets can be deduplicated first.
    """

    route: ShuffleRoute
    within_documents: bool
    records_at_once: int

    def enter(
        self,
        keys: np.ndarray,
        hashes: np.ndarray,
        doc_ids: np.ndarray,
        starts: np.ndarray,
    ) -> pa.Table:
        """Deduplicate locally, then bucket first occurrences by hash and duplicates by document to avoid key skew."""
        records = self.route.records(
            self.route.bucket_of(hashes), key=keys, doc_id=doc_ids, start=starts
        )
        is_dup = self._losers(records)
        records["bucket"][is_dup] = self.route.bucket_of(mix64(doc_ids[is_dup]))
        records["key"][is_dup] = np.zeros(1, keys.dtype)
        records["settled"][is_dup] = True
        return self.route.pack(records)

    def homeward(self) -> ShuffleRoute:
        """Return the shuffle route that groups duplicates by document."""
        return self.route._replace(dtype=DUPLICATE_DTYPE)

    def decide(self, bucket: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream a bucket and yield its duplicates, routed by document. Each flush retains only first occurrences."""
        buffer, num_pending = [], 0
        for batch in bucket:
            buffer.append(self.route.unpack(batch["parcel"]))
            num_pending += len(buffer[-1])
            if num_pending >= self.records_at_once:
                yield from self._eliminate(buffer).to_batches()
                num_pending = 0
        if num_pending:
            yield from self._eliminate(buffer).to_batches()

    def merge_losses(self, width: int, bucket: pa.Table) -> pa.Table:
        """Merge the duplicate windows in a ``homeward`` bucket into maximal intervals per document."""
        duplicates = self.homeward().unpack(bucket["parcel"])
        order = np.lexsort([duplicates["start"], duplicates["doc_id"]])
        doc_ids = duplicates["doc_id"][order]
        starts = duplicates["start"][order]
        is_new = np.append(
            True, (doc_ids[1:] != doc_ids[:-1]) | (np.diff(starts) > width)
        )
        intervals = pa.StructArray.from_arrays(
            [starts[is_new], starts[np.roll(is_new, -1)] + width], ["start", "end"]
        )
        first_idx = run_starts(doc_ids[is_new])
        interval_lists = build_list_column(
            np.append(first_idx, len(intervals)), intervals
        )
        return pa.table(
            {"doc_id": doc_ids[is_new][first_idx], "intervals": interval_lists}
        )

    def _eliminate(self, buffer: list[np.ndarray]) -> pa.Table:
        rows = np.concatenate([batch.view(np.uint8) for batch in buffer]).view(
            self.route.dtype
        )
        is_dup = rows["settled"].copy()
        candidates = np.flatnonzero(~is_dup)
        is_dup[candidates[self._losers(rows.take(candidates))]] = True
        buffer[:] = [rows.compress(~is_dup)]
        route = self.homeward()
        doc_ids = rows["doc_id"][is_dup]
        return route.pack(
            route.records(
                route.bucket_of(mix64(doc_ids)),
                doc_id=doc_ids,
                start=rows["start"][is_dup],
            )
        )

    def _losers(self, records: np.ndarray) -> np.ndarray:
        codes, first_idx = distinct(records["key"])
        repeated = np.flatnonzero((np.bincount(codes) > 1)[codes])
        codes = codes[repeated]
        doc_ids = records["doc_id"][repeated]
        starts = records["start"][repeated]
        is_dup = doc_ids > min_per_code(codes, doc_ids, len(first_idx))[codes]
        if self.within_documents:
            is_dup |= (
                starts
                > min_per_code(codes[~is_dup], starts[~is_dup], len(first_idx))[codes]
            )
        return repeated[is_dup]
