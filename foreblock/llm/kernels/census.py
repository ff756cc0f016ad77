"""Corpus-wide counting of hashed keys, with the totals for shared keys sent back to each block."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreblock.llm.kernels.arrays import distinct, min_per_code
from foreblock.llm.kernels.parcels import ShuffleRoute

KEY_COUNT_DTYPE = np.dtype(
    [("first", "i8"), ("key", "u4"), ("uses", "u4"), ("bucket", "u4"), ("sender", "u4")]
)


class KeyCounter(NamedTuple):
    """Shuffles partial counts to their key's bucket (``outward``) and totals back to the source blocks (``homeward``).

    A key's fingerprint is its bucket plus its low 32 bits. Keys with colliding fingerprints are counted together,
    so a total can overcount but never undercount, and equal keys always get the same result.
    """

    outward: ShuffleRoute
    homeward: ShuffleRoute

    def tally(self, block_id: int, keys: np.ndarray, doc_ids: np.ndarray) -> pa.Table:
        """Emit a partial count for each distinct key in a block. ``doc_ids`` must be ascending."""
        hashes = self._names(keys)
        codes, first_idx = distinct(hashes)
        hashes = hashes[first_idx]
        min_ids = doc_ids[first_idx]
        counts = 1 + np.bincount(
            codes[doc_ids != min_ids[codes]], minlength=len(first_idx)
        )
        records = self.outward.records(
            hashes >> np.uint64(32),
            key=hashes,
            uses=counts,
            first=min_ids,
            sender=block_id,
        )
        return self.outward.pack(records)

    def total(self, bucket: pa.Table) -> pa.Table:
        """Aggregate a bucket's partial counts and return totals for keys that occur in multiple documents."""
        records = self.outward.unpack(bucket["parcel"])
        codes, first_idx = distinct(records["key"])
        counts = np.bincount(codes, records["uses"]).clip(max=np.iinfo(np.uint32).max)
        is_shared = (counts > 1)[codes]
        records = records.compress(is_shared)
        codes = codes[is_shared]
        min_ids = min_per_code(codes, records["first"], len(first_idx))
        totals = {
            "key": records["key"],
            "uses": counts[codes],
            "first": min_ids[codes],
            "sender": records["bucket"],
        }
        return self.homeward.pack(self.homeward.records(records["sender"], **totals))

    def look_up(
        self, keys: np.ndarray, packed_totals: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, total count and first ``doc_id`` of each of a block's shared keys."""
        totals = self.homeward.unpack(packed_totals["parcel"])
        shared_hashes = pa.array(
            totals["sender"].astype(np.uint64) << np.uint64(32) | totals["key"]
        )
        match_idx = (
            pc.index_in(self._names(keys), shared_hashes).fill_null(-1).to_numpy()
        )
        shared_idx = np.flatnonzero(match_idx >= 0)
        return (
            shared_idx,
            totals["uses"][match_idx[shared_idx]],
            totals["first"][match_idx[shared_idx]],
        )

    def _names(self, keys: np.ndarray) -> np.ndarray:
        return self.outward.bucket_of(keys) << np.uint64(32) | keys & np.uint64(
            0xFFFFFFFF
        )
