"""Pack small records into fewer shuffle rows: each task emits one compressed payload per non-empty bucket."""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from foreblock.llm.kernels.arrays import run_starts

PACKED_RECORDS_SCHEMA = "bucket bigint, parcel binary"


class ShuffleRoute(NamedTuple):
    """Routes records of a structured ``dtype`` to one of ``buckets`` groups by their ``bucket`` field.

    A task writes to at most ``fan_out`` groups at once to keep payloads large. If there are more buckets than that,
    payloads are first shuffled to ranges of ``stride`` buckets and then repacked.
    """

    dtype: np.dtype
    buckets: int
    fan_out: int

    def strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes uniformly to buckets using their upper 32 bits."""
        return (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)

    def records(self, bucket: np.ndarray, **fields: np.ndarray) -> np.ndarray:
        records = np.zeros(len(bucket), self.dtype)
        for name, values in {"bucket": bucket, **fields}.items():
            records[name] = values
        return records

    def pack(self, records: np.ndarray, stride: int | None = None) -> pa.Table:
        """Compress records into one payload per target, transposing bytes so low-entropy positions compress well."""
        targets = (records["bucket"] // (stride or self.strides()[0])).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(targets, kind="stable")
        targets = targets[order]
        record_bytes = (
            records.take(order).view(np.uint8).reshape(-1, self.dtype.itemsize)
        )
        starts = run_starts(targets)
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(record_bytes[start:end].T.tobytes())
            for start, end in pairwise([*starts, len(record_bytes)])
        ]
        return pa.table(
            {
                "bucket": targets[starts].astype(np.int64),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def unpack(self, payloads: Iterable[pa.BinaryScalar]) -> np.ndarray:
        record_size = self.dtype.itemsize
        decompress = zstandard.ZstdDecompressor().decompress
        byte_planes = [
            np.frombuffer(decompress(payload.as_buffer()), np.uint8).reshape(
                record_size, -1
            )
            for payload in payloads
        ]
        record_bytes = np.empty(
            (sum(plane.shape[1] for plane in byte_planes), record_size), np.uint8
        )
        if byte_planes:
            np.concatenate([plane.T for plane in byte_planes], out=record_bytes)
        return record_bytes.reshape(-1).view(self.dtype)
