"""Read and write token shards: files of token ids with one seekable frame per document.

Each frame stores ids as little-endian unsigned integers. The file metadata is one byte for the id width, followed by
each frame's ``doc_id`` as a little-endian 64-bit integer. Documents with a null id come last and are not listed.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from tokenizers import Tokenizer

from foreblock.llm.kernels.arrays import lengths_to_offsets, run_starts
from foreblock.llm.kernels.byte_bpe import BpeEncoder
from foreblock.llm.kernels.seekable import SeekableReader, SeekableWriter
from foreblock.llm.kernels.texts import SLICE_BYTES, slice_batches

FILES_SCHEMA = (
    "file int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
)
STORED_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_BUFFER_BYTES = 1 << 20


def shard_file_name(shard_id: int) -> str:
    return f"tokens-{shard_id:07d}.zst"


def token_id_width(tokenizer_json: str, end_id: int) -> int:
    """Return the bytes per token id: 2 if every id fits in 16 bits, otherwise 4."""
    return (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )


def write_shard(
    shard_dir: str,
    shard_id: int,
    batches: Iterable[pa.RecordBatch],
    tokenizer_json: str,
    end_id: int,
    width: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize sorted documents into one shard and yield its statistics. Empty input writes no file.

    The shard is written to a temporary path and renamed once complete. Retries write identical bytes.
    """
    batches = slice_batches(batches, "text")
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = FileSystem.from_uri(shard_dir)
    temp_path = f"{root}/.{shard_file_name(shard_id)}.{uuid.uuid4().hex}"
    encoder = BpeEncoder(tokenizer_json)
    doc_id_chunks = []
    n_docs = 0
    n_tokens = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as sink:
        writer = SeekableWriter(sink, level)
        for batch in chain([first_batch], batches):
            offsets, token_ids = encoder(batch["text"])
            terminated_ids = np.insert(
                token_ids.astype(f"<u{width}"), offsets[1:], end_id
            )
            for start, end in pairwise(offsets + np.arange(len(offsets))):
                writer.write_frame(terminated_ids[start:end].tobytes())
            doc_id_chunks.append(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(terminated_ids)
        doc_ids = np.concatenate(doc_id_chunks)
        writer.finish(bytes([width]) + doc_ids.tobytes())
    fs.move(temp_path, f"{root}/{shard_file_name(shard_id)}")
    doc_id_bounds = doc_ids[[0, -1]] if len(doc_ids) else [None, None]
    stats = dict(
        zip(
            ("first_doc_id", "last_doc_id", "n_docs", "n_tokens"),
            (*doc_id_bounds, n_docs, n_tokens),
        )
    )
    stats_columns = {
        name: pa.array([value], pa.int64()) for name, value in stats.items()
    }
    yield pa.record_batch({"file": pa.array([shard_id], pa.int32()), **stats_columns})


def read_shard(
    shard_dir: str, shard_id: int, start: int, doc_id_filter: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """Read a shard's documents, optionally only those in ``doc_id_filter``. ``start`` is its global token offset."""
    fs, root = FileSystem.from_uri(shard_dir)
    with fs.open_input_file(f"{root}/{shard_file_name(shard_id)}") as file:
        reader = SeekableReader(
            io.BufferedReader(file, _BUFFER_BYTES) if doc_id_filter is None else file,
            shard_file_name(shard_id),
        )
        width = reader.metadata[0]
        stored_doc_ids = np.frombuffer(reader.metadata[1:], "<i8")
        doc_ids = pa.concat_arrays(
            [
                pa.array(stored_doc_ids),
                pa.nulls(len(reader.sizes) - len(stored_doc_ids), pa.int64()),
            ]
        )
        token_counts = reader.sizes.astype(np.int64) // width
        starts = start + lengths_to_offsets(token_counts)
        frames = (
            np.arange(len(token_counts))
            if doc_id_filter is None
            else np.flatnonzero(np.isin(stored_doc_ids, doc_id_filter))
        )
        for frame_batch in np.split(
            frames, run_starts(4 * np.cumsum(token_counts[frames]) // SLICE_BYTES)[1:]
        ):
            token_ids = [
                np.frombuffer(reader.read_frame(frame), f"<u{width}")
                .astype("<u4")
                .tobytes()
                for frame in frame_batch
            ]
            columns = {
                "doc_id": doc_ids.take(frame_batch),
                "start": starts[frame_batch],
                "n_tokens": token_counts[frame_batch],
            }
            yield pa.record_batch({**columns, "ids": pa.array(token_ids, pa.binary())})
