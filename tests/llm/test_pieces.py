"""Tests for SentencePiece encoding, decoding and token counts."""

import struct
from functools import cache
from itertools import pairwise

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from foreblock.llm import queries
from foreblock.llm.kernels.pieces import PieceEncoder, PieceModel
from foreblock.llm.kernels.prefix_trie import PrefixTrie
from foreblock.llm.piece_encoding import decode, encode
from foreblock.llm.token_counts import count_tokens, aggregate_token_counts
from foreblock.llm.vocabularies import (
    PIECE_MODEL_FILE,
    load_piece_model,
    resolve_tokenizer_path,
)
from tests.llm import made_up
from tests.llm.support import collect_by_key, documents, read_corpus
from tests.support import get_physical_plan, rows


def small_model(scores: dict[str, float]) -> PieceModel:
    pieces = {
        piece: (256 + i, score) for i, (piece, score) in enumerate(scores.items())
    }
    piece_bytes = [*(bytes([byte]) for byte in range(256)), *map(str.encode, scores)]
    return PieceModel(
        pieces, piece_bytes, list(range(256)), unknown_id=0, leading_space=False
    )


def serialize_unigram_model(model: PieceModel) -> bytes:
    """Serialize the vocabulary with the given model's scores as a SentencePiece unigram model protobuf."""
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    special_types = {
        2: processor.is_unknown,
        3: processor.is_control,
        6: processor.is_byte,
    }
    scores, entries = dict(model.pieces.values()), []
    for piece_id in range(processor.get_piece_size()):
        piece_type = next(
            (code for code, is_type in special_types.items() if is_type(piece_id)), 1
        )
        score_and_type = struct.pack(
            "<BfBB", 0x15, scores.get(piece_id, 0), 0x18, piece_type
        )
        entries.append(
            encode_field(
                1,
                encode_field(1, processor.id_to_piece(piece_id).encode())
                + score_and_type,
            )
        )
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x18\x01\x20\x00"
    return b"".join(
        [
            *entries,
            encode_field(2, unigram_with_byte_fallback),
            encode_field(3, preserve_whitespace),
        ]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4),
        st.integers(-9, -1),
        min_size=1,
        max_size=12,
    ),
    st.text("ab é語", max_size=16),
)
def test_encoder_and_trie_match_optimal_segmentation(scores, text):
    model = small_model(scores)

    @cache
    def find_best_segmentation(prefix: str) -> tuple[float, tuple[int, ...]]:
        candidates = []
        for start in range(len(prefix)):
            score, ids = find_best_segmentation(prefix[:start])
            if (last_piece := prefix[start:]) in scores:
                candidates.append(
                    (score + scores[last_piece], (*ids, model.pieces[last_piece][0]))
                )
            elif len(last_piece) == 1:
                candidates.append(
                    (score + model.unknown_score(), (*ids, *last_piece.encode()))
                )
        return max(candidates, key=lambda candidate: candidate[0], default=(0, ()))

    assert PieceEncoder(model)(pa.array([text]))[0].to_pylist() == [
        list(find_best_segmentation(text)[1])
    ]
    assert PrefixTrie(model, max_nodes=5)(pa.array([text]))[1].tolist() == [
        len(find_best_segmentation(text)[1])
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(0, 6),
        min_size=1,
        max_size=40,
    ),
    st.lists(st.integers(0, 40), max_size=8),
)
def test_encoder_and_trie_match_reference_bpe_for_any_merge_order(ranks, piece_indices):
    pieces = [*ranks, "語"]
    text = "".join(pieces[index % len(pieces)] for index in piece_indices)
    model = small_model(dict.fromkeys(ranks, -1))._replace(merge_ranks=ranks)
    symbols = list(text)
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        _, i = min(merges)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    ids = [
        n
        for symbol in symbols
        for n in (model.pieces[symbol][:1] if symbol in ranks else symbol.encode())
    ]

    assert PieceEncoder(model)(pa.array([text]))[0].to_pylist() == [ids]
    assert PrefixTrie(model, max_nodes=5)(pa.array([text]))[1].tolist() == [len(ids)]


def test_ids_match_sentencepiece_for_edge_case_and_long_texts(spark, piece_model):
    texts = [
        *made_up.corpus().values(),
        *(" " * n + "x" + "=" * n for n in range(70)),
        *piece_model.pieces,
    ]
    corpus = dict(
        enumerate(
            (text or "").replace("▁", "")
            for text in [*texts, "".join(piece_model.pieces)]
        )
    )
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )
    expected = processor.encode(list(corpus.values()), num_threads=1)
    assert rows(encode(documents(spark, corpus), piece_model)) == list(
        enumerate(expected)
    )


def test_unigram_ids_match_sentencepiece_with_same_scores(
    spark, piece_model, data_dir, tmp_path
):
    model_path = tmp_path / "unigram.model"
    piece_model = piece_model.as_unigram()
    model_path.write_bytes(serialize_unigram_model(piece_model))
    assert load_piece_model(model_path) == piece_model
    # SentencePiece sums scores in float32, which is exact only for short texts, and treats U+2581 as a space.
    texts = [*list(read_corpus(data_dir).values())[:200], *made_up.corpus().values()]
    corpus = dict(enumerate((text or "")[:1000].replace("▁", "") for text in texts))
    expected = sentencepiece.SentencePieceProcessor(model_file=str(model_path)).encode(
        list(corpus.values()), num_threads=1
    )
    assert rows(encode(documents(spark, corpus), piece_model)) == list(
        enumerate(expected)
    )


def test_edge_case_and_long_texts_round_trip_with_matching_token_counts(
    spark, piece_model
):
    corpus = made_up.corpus()
    docs_df = documents(spark, corpus)
    decoded_df = decode(
        encode(docs_df, piece_model), piece_model, keep=["doc_id", "piece_ids"]
    )
    result = collect_by_key(decoded_df)
    assert {doc_id: row["text"] for doc_id, row in result.items()} == {
        key: text or "" for key, text in corpus.items()
    }
    assert "Exchange" not in get_physical_plan(decoded_df)
    for trie_nodes in (100, 100_000):
        counts_df = count_tokens(docs_df, piece_model, trie_nodes=trie_nodes).select(
            "doc_id", "n_tokens"
        )
        assert rows(counts_df) == sorted(
            (doc_id, len(row["piece_ids"])) for doc_id, row in result.items()
        )


def test_decode_handles_null_empty_control_and_invalid_ids(spark, piece_model):
    word_id = piece_model.pieces[" the"][0]
    lead_byte_id = piece_model.byte_ids[0xC3]
    data = [
        (1, None),
        (2, []),
        (3, [1, word_id, word_id, 2]),
        (4, [word_id, lead_byte_id]),
        (5, [word_id, None, -7, 10**6]),
    ]
    decoded_df = decode(
        spark.createDataFrame(data, "doc_id int, piece_ids array<int>"), piece_model
    )
    assert rows(decoded_df) == [
        (1, ""),
        (2, ""),
        (3, "the the"),
        (4, "the�"),
        (5, "the" + " ⁇ " * 3),
    ]


def test_trie_has_one_node_per_distinct_prefix():
    trie = PrefixTrie(
        small_model({"a": -2, "b": -2, "ab": -1, "bab": -1.5}), max_nodes=100
    )
    assert [
        trie.insert(word) for word in (b"abab", b"aba", b"abb", b"bab", b"abab")
    ] == [2, 2, 2, 1, 2]
    assert len(trie) == len({"", "a", "ab", "aba", "abab", "abb", "b", "ba", "bab"})
    assert (trie.insert(b"ab" * 5000), len(trie)) == (5000, 100)


def test_aggregates_token_counts_by_group_including_null_keys(spark):
    docs_df = spark.createDataFrame(
        [("x", "abab"), ("x", "abab"), ("x", "c"), (None, None)],
        "source string, text string",
    )
    totals_df = aggregate_token_counts(
        docs_df, small_model({"ab": -1}), ["source"]
    ).fillna("")
    assert rows(totals_df) == [("", 1, 0, 0), ("x", 3, 5, 2)]
    assert rows(aggregate_token_counts(docs_df.limit(0), small_model({"ab": -1}))) == [
        (0, 0, 0)
    ]


def test_reports_are_consistent_and_match_sentencepiece(spark, data_dir):
    encoded = collect_by_key(queries.sentencepiece_round_trip(spark, data_dir))
    corpus = read_corpus(data_dir)
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )
    assert {
        doc_id: processor.decode(row["piece_ids"]) for doc_id, row in encoded.items()
    } == corpus
    assert all(row["round_trip"] for row in encoded.values())
    counts = dict(
        rows(
            queries.document_token_counts(spark, data_dir).select("doc_id", "n_tokens")
        )
    )
    assert counts == {doc_id: row["n_tokens"] for doc_id, row in encoded.items()}
    assert all(
        encoded[doc_id]["piece_ids"] == processor.encode(text)
        for doc_id, text in corpus.items()
    )
