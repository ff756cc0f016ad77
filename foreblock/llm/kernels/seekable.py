"""Read and write the Zstandard seekable format: independent frames followed by a table of sizes and checksums.

The metadata and seek table are stored in skippable frames, so any zstd decoder can decompress the file's data.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from foreblock.llm.kernels.arrays import lengths_to_offsets

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_SIZE = 8
_ENTRY, _ENTRY_SIZE = "<III", 12
_FOOTER, _FOOTER_SIZE = "<IBI", 9
_CHECKSUM, _CHECKSUM_SIZE = "<I", 4


class SeekableWriter:
    def __init__(self, sink: BinaryIO, level: int):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def write_frame(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write ``metadata`` and its checksum in a skippable frame, followed by the seek table."""
        self._write(
            _build_skippable_frame(
                _SKIPPABLE_MAGIC, struct.pack(_CHECKSUM, _checksum(metadata)) + metadata
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self._entries) // _ENTRY_SIZE, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._sink.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Reads the seek table and metadata eagerly, and frames on demand. Raises ``OSError`` on corrupt data."""

    def __init__(self, source: BinaryIO, name: str):
        self._source = source
        self._name = name
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = source.seek(0, 2)
        self._expect(file_size >= _FOOTER_SIZE, "no seek table")
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(file_size - _FOOTER_SIZE, file_size)
        )
        table_offset = file_size - _FOOTER_SIZE - n_frames * _ENTRY_SIZE
        self._expect(
            (flags, magic) == (_CHECKSUM_FLAG, _SEEKABLE_MAGIC)
            and n_frames > 0
            and table_offset > 0,
            "no seek table",
        )
        entries = np.frombuffer(
            self._read(table_offset, file_size - _FOOTER_SIZE), "<u4"
        ).reshape(n_frames, 3)
        self._offsets = lengths_to_offsets(entries[:, 0])
        self.sizes = entries[:-1, 1]
        self._checksums = entries[:, 2]
        self._expect(
            self._offsets[-1] + _SKIPPABLE_HEADER_SIZE == table_offset,
            "the seek table doesn't fit the file",
        )
        metadata_payload = self._read(
            self._offsets[-2] + _SKIPPABLE_HEADER_SIZE, self._offsets[-1]
        )
        self.metadata = metadata_payload[_CHECKSUM_SIZE:]
        self._expect(
            metadata_payload.startswith(
                struct.pack(_CHECKSUM, _checksum(self.metadata))
            ),
            "wrong checksum of metadata",
        )

    def read_frame(self, index: int) -> bytes:
        frame = self._read(self._offsets[index], self._offsets[index + 1])
        try:
            self._expect(
                zstandard.frame_content_size(frame) == self.sizes[index],
                f"wrong size of frame {index}",
            )
            content = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise OSError(
                f"{self._name} is damaged: frame {index} can't be decoded"
            ) from error
        self._expect(
            _checksum(content) == self._checksums[index],
            f"wrong checksum of frame {index}",
        )
        return content

    def _read(self, start: int, end: int) -> bytes:
        self._source.seek(start)
        return self._source.read(end - start)

    def _expect(self, condition: bool, message: str) -> None:
        if not condition:
            raise OSError(f"{self._name} is damaged: {message}")


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
