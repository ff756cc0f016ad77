import math
import random

import pytest
from pyspark.sql.functions import lit

from foreblock.llm import queries
from foreblock.llm.quality import (
    assess_quality,
    fit_references,
    jensen_shannon_distance,
    with_total,
    without_junk,
)
from foreblock.session import temporary_settings
from tests.llm import brute_force, made_up
from tests.llm.support import collect_by_key, documents, read_rows
from tests.support import get_physical_plan, rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def make_clean_and_corrupted_docs() -> tuple[list[tuple], list[tuple]]:
    """Return clean documents and deliberately corrupted ones that still pass the base quality rules."""
    rng = random.Random(0)
    clean = [
        (made_up.generate_text(rng, lang, rng.choice([50, 80, 300, 2000])), lang)
        for lang in ("en", "de") * 40
    ]
    clean += [
        (made_up.generate_text(rng, "de", 200), "en"),
        (made_up.generate_text(rng, "en", 200), None),
    ]
    words = made_up.generate_text(rng, "en", 300).split()
    corrupted = [
        " ".join(words).upper(),
        " ".join(f"{word}###" for word in words),
        " ".join(word for word in words if len(word) > 4),
        " ".join(f"{word} {rng.randrange(10**9)}" for word in words),
        " ".join("".join(rng.choices("-=+", k=9)) for _ in words),
    ]
    return [(doc_id, *doc) for doc_id, doc in enumerate(clean)], [
        (-1 - i, text, "en") for i, text in enumerate(corrupted)
    ]


def test_jensen_shannon_distance_matches_known_values(spark):
    data = [([1, 3], [2, 6]), ([5, 0], [0, 1]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    histograms = spark.createDataFrame(data, "a array<int>, b array<int>")
    distances = [
        row[0]
        for row in histograms.select(
            jensen_shannon_distance(*map(with_total, histograms))
        ).collect()
    ]
    assert distances == [
        0,
        pytest.approx(1),
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_base_counts_match_brute_force(spark):
    corpus = made_up.corpus()
    assessed = assess_quality(documents(spark, corpus).withColumn("lang", lit(None)))
    expected = []
    for doc_id, text in corpus.items():
        n_words, *_, n_repeat_words = counts = brute_force.base_counts(text)
        failed = n_words < 50 or 2 * n_repeat_words > n_words
        expected.append((doc_id, *counts, failed, not failed, None, None, None))
    assert rows(assessed) == sorted(expected)


def test_filter_keeps_only_clean_docs_regardless_of_language_label(spark):
    clean, corrupted = make_clean_and_corrupted_docs()
    docs = spark.createDataFrame(clean + corrupted, DOCS_SCHEMA)
    result = collect_by_key(assess_quality(docs))
    assert not any(row["base_failed"] for row in result.values())
    assert [result[doc_id]["reference_lang"] for doc_id in (80, 81)] == ["de", "en"]
    assert rows(without_junk(docs)) == clean


def test_corrupted_duplicates_do_not_bias_references_and_ids_are_ignored(spark):
    clean, corrupted = make_clean_and_corrupted_docs()
    duplicates = [(doc_id, *corrupted[1][1:]) for doc_id in (*range(200), None)]
    docs = spark.createDataFrame(
        [*clean, clean[0], (None, *clean[1][1:]), *duplicates], DOCS_SCHEMA
    )
    assert rows(without_junk(docs).fillna(-1)) == sorted(
        [*clean, clean[0], (-1, *clean[1][1:])]
    )


def test_prefitted_and_implicitly_fitted_references_give_same_results(spark):
    clean, corrupted = make_clean_and_corrupted_docs()
    docs = spark.createDataFrame([*clean, *corrupted, (99, None, None)], DOCS_SCHEMA)
    assert collect_by_key(
        assess_quality(docs.drop("lang"), references=fit_references(docs))
    ) == collect_by_key(assess_quality(docs))


def test_filter_does_not_shuffle_text_with_auto_broadcast_disabled(spark):
    clean, corrupted = make_clean_and_corrupted_docs()
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            without_junk(spark.createDataFrame(clean + corrupted, DOCS_SCHEMA))
        )
    assert "LeftAnti" not in plan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_trusted_references_filter_mostly_corrupted_stream(spark, tmp_path):
    clean, corrupted = make_clean_and_corrupted_docs()
    references = fit_references(spark.createDataFrame(clean[2:], DOCS_SCHEMA))
    source_df = spark.createDataFrame([*clean[:2], *corrupted], DOCS_SCHEMA).drop(
        "lang"
    )
    source_df.write.parquet(f"{tmp_path}/arriving")
    filtered_df = without_junk(
        spark.readStream.schema(source_df.schema).parquet(f"{tmp_path}/arriving"),
        references=references,
    )
    writer = filtered_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/kept").awaitTermination()
    assert rows(spark.read.parquet(f"{tmp_path}/kept")) == [
        doc[:2] for doc in clean[:2]
    ]


def test_report_agrees_with_held_out_labels(spark, data_dir):
    result = collect_by_key(queries.quality_verdicts(spark, data_dir))
    labels = read_rows(data_dir, "labels")
    eval_labels = [
        label for label in labels if not result[label["doc_id"]]["base_failed"]
    ]
    for quality in (0, 1):
        predictions = [
            result[label["doc_id"]]["kept"]
            for label in eval_labels
            if label["quality"] == quality
        ]
        assert predictions.count(bool(quality)) >= 0.97 * len(predictions) > 0
