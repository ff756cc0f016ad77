import random
import zlib

import numpy as np
import pytest

from foreblock.llm import queries
from foreblock.llm.kernels.context_trees import SYMBOL_BITS, SYMBOLS, ContextTree
from foreblock.llm.language_id import fit_language_models, identify_languages
from tests.llm import brute_force, made_up
from tests.llm.support import collect_by_key, documents, read_rows
from tests.support import rows

LABELLED_SCHEMA = "lang string, text string"


def training_texts() -> list[tuple]:
    rng = random.Random(0)
    texts = [
        (lang, made_up.generate_text(rng, lang, 60))
        for lang in ("de", "en")
        for _ in range(8)
    ]
    return [
        *texts,
        texts[0],
        ("en", None),
        ("en", "a"),
        (None, "no label"),
        ("fr", ""),
        ("fr", None),
    ]


@pytest.mark.parametrize(
    ("order", "counts_per_pass"), [(3, 10**6), (1, 10**6), (5, 3000)]
)
def test_code_lengths_match_brute_force_regardless_of_model_sharding(
    spark, order, counts_per_pass
):
    training_rows = training_texts()
    rng = random.Random(1)
    texts = [
        *(
            made_up.generate_text(rng, lang, n_words)
            for lang in ("de", "en")
            for n_words in (1, 5, 40)
        ),
        *made_up.EDGE_CASE_TEXTS,
    ]
    models = fit_language_models(
        spark.createDataFrame(training_rows, LABELLED_SCHEMA), order
    )
    docs_df = documents(spark, list(enumerate(texts)))
    result = collect_by_key(
        identify_languages(docs_df, models, counts_per_pass=counts_per_pass)
    )
    reference_models = {
        lang: brute_force.PpmModel(
            [text for label, text in training_rows if label == lang and text], order
        )
        for lang in ("de", "en")
    }
    for doc_id, text in enumerate(texts):
        row = result[doc_id]
        if any(map(str.isalpha, text or "")):
            bits = {lang: model.bits(text) for lang, model in reference_models.items()}
            min_bits = min(bits.values())
            assert row["lang_pred"] == min(bits, key=bits.get)
            assert row["bits"] == pytest.approx(min_bits, abs=1e-3)
            assert row["score"] == pytest.approx(
                1 / sum(2 ** (min_bits - n_bits) for n_bits in bits.values()), abs=1e-4
            )
        else:
            assert (row["lang_pred"], row["score"], row["bits"]) == ("und", 0, None)


def test_byte_probabilities_sum_to_one_in_each_context(spark):
    counts_df = fit_language_models(
        spark.createDataFrame(training_texts(), LABELLED_SCHEMA), order=2
    ).counts
    tree = ContextTree(counts_df.filter("lang = 'en'").toArrow(), range(SYMBOLS))
    for first_symbol, second_symbol in (b"th", b"e ", b"qt", b"qq", (256, 256)):
        ngrams = (
            first_symbol << 2 * SYMBOL_BITS | second_symbol << SYMBOL_BITS
        ) + np.arange(256)
        assert (2 ** -tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_long_text_is_scored_without_truncation(spark):
    models = fit_language_models(
        spark.createDataFrame(training_texts(), LABELLED_SCHEMA)
    )
    docs_df = documents(spark, {1: "der " * 2, 2: "der " * 3, 3: "der " * 600_000})
    two_word_bits, three_word_bits, long_text_bits = (
        bits
        for _, bits in rows(
            identify_languages(docs_df, models).select("doc_id", "bits")
        )
    )
    assert long_text_bits == pytest.approx(
        two_word_bits + (three_word_bits - two_word_bits) * 599_998, abs=1e-6
    )


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs_df = documents(spark, {1: "word"})
    tied_df = spark.createDataFrame([("y", "same"), ("x", "same")], LABELLED_SCHEMA)
    assert rows(
        identify_languages(docs_df, fit_language_models(tied_df)).drop("bits")
    ) == [(1, "x", 0.5)]
    assert rows(identify_languages(docs_df, fit_language_models(tied_df.limit(0)))) == [
        (1, "und", 0.0, None)
    ]


def test_report_is_accurate_on_held_out_documents(spark, data_dir):
    result = collect_by_key(queries.language_predictions(spark, data_dir))
    docs = read_rows(data_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert {doc_id for doc_id, row in result.items() if row["held_out"]} == {
        doc["doc_id"] for doc in held_out
    }
    assert sum(
        result[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    ) >= 0.97 * len(held_out)
    assert len(result) == len(docs) and all(
        0 <= row["score"] <= 1 for row in result.values()
    )
