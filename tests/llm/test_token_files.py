import io
import json
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from foreblock.llm import queries
from foreblock.llm.kernels.byte_bpe import BpeEncoder
from foreblock.llm.kernels.seekable import SeekableReader, SeekableWriter
from foreblock.llm.token_files import (
    read_documents,
    read_manifest,
    read_token_files,
    write_token_files,
)
from foreblock.llm.vocabularies import BYTE_BPE_FILE, resolve_tokenizer_path
from tests.llm import made_up
from tests.llm.support import documents, read_corpus
from tests.support import rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aZ7é×я語🙂.,'!",
    "'s",
    "'ll",
    " the",
    "\n\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE_FILE)))


@pytest.fixture(scope="module")
def encoder(library) -> BpeEncoder:
    return BpeEncoder(library.to_str())


def expected_rows(tokenizer: Tokenizer, corpus: dict, end_id: int) -> list[tuple]:
    expected, start = [], 0
    for doc_id in sorted(corpus):
        ids = [
            *tokenizer.encode(corpus[doc_id] or "", add_special_tokens=False).ids,
            end_id,
        ]
        expected.append((doc_id, start, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    return expected


def encode_texts(encoder: BpeEncoder, texts: list[str]) -> list[list[int]]:
    offsets, ids = encoder(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(library, encoder, texts):
    assert encode_texts(encoder, texts) == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_other_tokenizer_configs_fall_back_to_unchunked_encoding(library):
    config = json.loads(library.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = (
        Tokenizer.from_str(json.dumps(config))
        .encode("one, two\nthree", add_special_tokens=False)
        .ids
    )
    assert encode_texts(BpeEncoder(json.dumps(config)), ["one, two\nthree"]) == [
        expected
    ]


def test_seek_table_matches_spec_and_reader_never_returns_corrupted_data():
    sink = io.BytesIO()
    payloads = [b"first" * 9, b"", b"third"]
    writer = SeekableWriter(sink, level=3)
    for payload in payloads:
        writer.write_frame(payload)
    writer.finish(b"notes")
    data = sink.getvalue()
    assert struct.unpack("<IBI", data[-9:]) == (4, 0x80, 0x8F92EAB1)
    magic, table_size, _, size, checksum = struct.unpack("<5I", data[-65:-45])
    assert (magic, table_size, size, checksum) == (
        0x184D2A5E,
        57,
        45,
        xxhash.xxh64_intdigest(payloads[0]) % 2**32,
    )

    def try_read(file_bytes: bytes) -> list[bytes] | None:
        try:
            reader = SeekableReader(io.BytesIO(file_bytes), "file")
            return [*map(reader.read_frame, range(len(reader.sizes))), reader.metadata]
        except OSError:
            return None

    assert try_read(data) == [*payloads, b"notes"]
    # Simulate corruption with a flipped byte and a truncation at every offset.
    for i in range(len(data)):
        assert try_read(data[:i] + bytes([data[i] ^ 0xFF]) + data[i + 1 :]) in (
            None,
            try_read(data),
        )
        assert try_read(data[:i]) is None


@pytest.mark.parametrize(("end_id", "stored_as"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_store_corpus_in_doc_id_order(
    spark, library, tmp_path, end_id, stored_as
):
    corpus = made_up.corpus()
    folder = tmp_path / "my tokens"
    write_token_files(
        documents(spark, corpus),
        str(folder),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        end_id,
        100_000,
    )
    expected = expected_rows(library, corpus, end_id)
    assert rows(read_token_files(spark, str(folder))) == expected

    files = sorted(folder.glob("*.zst"))
    assert 1 < len(files) == read_manifest(spark, str(folder)).count()
    compressed = b"".join(file.read_bytes() for file in files)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, stored_as).astype("<u4").tobytes() == b"".join(
        row[-1] for row in expected
    )

    requested_ids = spark.createDataFrame(
        [(row[0],) for row in expected[::7] * 2] + [(None,), (5000,)], "doc_id bigint"
    )
    assert rows(read_documents(requested_ids, str(folder))) == expected[::7]


def test_only_requested_frames_are_decompressed(spark, library, tmp_path):
    corpus = {1: "the first of the documents", 2: "the second", 3: "the third"}
    write_token_files(
        documents(spark, corpus),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        end_id=2,
    )
    (file,) = tmp_path.glob("*.zst")
    # Deliberately corrupt the first document's frame.
    file.write_bytes(file.read_bytes()[:12] + b"??" + file.read_bytes()[14:])
    requested_ids = spark.range(2, 4).toDF("doc_id")
    assert (
        rows(read_documents(requested_ids, str(tmp_path)))
        == expected_rows(library, corpus, 2)[1:]
    )
    with pytest.raises(PythonException, match="checksum of frame 0"):
        read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, corpus),
            str(tmp_path),
            resolve_tokenizer_path(BYTE_BPE_FILE),
            end_id=2,
        )


def test_preserves_duplicate_rows_and_sorts_null_ids_last(spark, tmp_path):
    docs = documents(spark, [(None, "x y"), (5, "a"), (5, "a"), (4, None)])
    write_token_files(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        end_id=2,
        text_bytes_per_file=20,
    )
    stored = read_token_files(spark, str(tmp_path)).select(
        "start", "doc_id", "n_tokens"
    )
    assert rows(stored) == [(0, 4, 1), (1, 5, 2), (3, 5, 2), (5, None, 3)]
    assert rows(read_documents(docs, str(tmp_path)).select("start")) == [
        (0,),
        (1,),
        (3,),
    ]


def test_report_matches_reference_tokenizer(spark, library, data_dir):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_rows(library, read_corpus(data_dir), 2)
    ]
    assert rows(queries.seekable_token_files(spark, data_dir)) == expected
