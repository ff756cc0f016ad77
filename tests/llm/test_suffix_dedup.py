import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foreblock.llm import queries
from foreblock.llm.kernels.suffix_array import compute_permuted_lcp, build_suffix_array
from foreblock.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force, made_up
from tests.llm.support import SIZINGS, collect_by_key, documents, pairs, read_corpus
from tests.support import rows


def assert_suffix_and_lcp_arrays(data: bytes) -> None:
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *suffix_array], suffix_array)
    ]
    assert compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected


@settings(deadline=None)
@given(
    st.binary(max_size=300)
    | st.lists(st.sampled_from([0, 1, 255]), max_size=400).map(bytes)
)
def test_suffix_and_lcp_arrays_for_short_strings(data):
    assert_suffix_and_lcp_arrays(data)


def test_suffix_and_lcp_arrays_for_long_and_repetitive_strings():
    rng = random.Random(1)
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 3000:
        previous, fibonacci = fibonacci, fibonacci + previous
    text = " ".join(made_up.words(rng, 400)).encode()
    for data in (
        fibonacci,
        bytes(2000),
        b"ab" * 900 + b"c" * 500,
        rng.randbytes(20_000),
        text + text[9:] + text,
    ):
        assert_suffix_and_lcp_arrays(data)


@pytest.mark.parametrize(
    ("width", "sizing"), [(50, "ordinary"), (50, "tiny"), (8, "ordinary"), (21, "tiny")]
)
def test_removed_bytes_match_brute_force(spark, width, sizing):
    corpus = made_up.corpus(width, long_words=9000)
    result = collect_by_key(
        remove_repeated_bytes(documents(spark, corpus), width, SIZINGS[sizing])
    )
    assert result.keys() == corpus.keys()
    for doc_id, removed in brute_force.repeated_byte_positions(corpus, width).items():
        row, data = result[doc_id], (corpus[doc_id] or "").encode()
        assert (row["n_bytes"], row["n_removed"]) == (len(data), len(removed))
        assert pairs(row["removed"]) == brute_force.intervals(removed)
        assert row["kept"] == bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )


def test_matches_respect_document_boundaries_and_require_lower_doc_id(spark):
    texts = [
        (1, "01234"),
        (2, "56789"),
        (3, "0123456789" * 2),
        (3, "0123456789" * 2),
        (4, "<12345678>"),
    ]
    docs = documents(spark, [*texts, (None, "0123456789")])
    result = remove_repeated_bytes(docs, width=8).selectExpr(
        "coalesce(doc_id, 0)", "string(kept)"
    )
    assert rows(result) == [
        (0, "0123456789"),
        (1, "01234"),
        (2, "56789"),
        (3, "0123456789" * 2),
        (4, "<>"),
    ]


def test_report_matches_brute_force(spark, data_dir):
    corpus = read_corpus(data_dir)
    expected = []
    for doc_id, removed in brute_force.repeated_byte_positions(corpus, 50).items():
        data = corpus[doc_id].encode()
        digest = brute_force.sha256(
            bytes(byte for offset, byte in enumerate(data) if offset not in removed)
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(removed),
                len(brute_force.intervals(removed)),
                digest,
            )
        )
    assert rows(queries.suffix_array_dedup(spark, data_dir)) == sorted(expected)
