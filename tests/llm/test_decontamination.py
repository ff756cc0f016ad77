import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foreblock.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_contamination,
)
from foreblock.llm.kernels.suffix_automaton import ItemAutomaton
from tests.llm import brute_force, made_up
from tests.llm.support import collect_by_key, documents, pairs
from tests.support import get_physical_plan, rows

ITEMS_SCHEMA = "item_id bigint, text string"
phrases = st.lists(st.sampled_from("aabc"), max_size=14).map(" ".join)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(phrases, min_size=1, max_size=5),
    st.lists(phrases, min_size=1, max_size=3),
    st.integers(1, 5),
)
def test_automaton_matches_brute_force_on_small_vocabulary(items, texts, width):
    ids = [str(i) for i in range(len(items))]
    interval_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    empty_matches = [
        pa.array([[]] * len(texts), pa.list_(dtype))
        for dtype in (interval_type, pa.string())
    ]
    automaton = ItemAutomaton(pa.table({"item_id": ids, "text": items}), width)
    _, _, hits, matched_ids, *_ = automaton.scan(
        pa.array(texts), *empty_matches, pa.array([0] * len(texts))
    )
    expected = brute_force.benchmark_hits(
        dict(enumerate(texts)), list(zip(ids, items)), width
    ).values()
    assert [pairs(spans) for spans in hits.to_pylist()] == [
        brute_force.intervals(positions) for positions, _ in expected
    ]
    assert matched_ids == [sorted(item_ids) for _, item_ids in expected]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 3000])
def test_hits_match_brute_force_regardless_of_benchmark_sharding(
    spark, automaton_bytes
):
    corpus = made_up.corpus(1)
    items = made_up.benchmark(corpus, 1)
    rule = ContaminationRule(automaton_bytes=automaton_bytes)
    result = collect_by_key(
        find_contamination(
            documents(spark, corpus), spark.createDataFrame(items, ITEMS_SCHEMA), rule
        )
    )
    assert result.keys() == corpus.keys()
    for doc_id, (positions, item_ids) in brute_force.benchmark_hits(
        corpus, items, 13
    ).items():
        row = result[doc_id]
        n_words = len(brute_force.normalized_words(corpus[doc_id]))
        assert (row["n_words"], row["n_hit"], pairs(row["hits"])) == (
            n_words,
            len(positions),
            brute_force.intervals(positions),
        )
        assert row["item_ids"] == sorted(map(str, item_ids))
        assert row["contaminated"] == (
            bool(positions) and 20 * len(positions) >= n_words
        )


def test_removes_spans_meeting_length_or_coverage_threshold(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "What is: one, two; three?")], ITEMS_SCHEMA
    )
    filler = " x" * 16
    texts = {
        1: "Say ONE two-three now",
        2: f"one two three{filler}",
        3: f"Go! is one two three.{filler}",
        4: None,
    }
    docs_df = documents(spark, texts)
    rule = ContaminationRule(window_words=3, coverage_percent=50, span_words=4)
    contamination_df = find_contamination(docs_df, benchmark_df, rule)
    assert rows(contamination_df.select("doc_id", "longest_match", "contaminated")) == [
        (1, 3, True),
        (2, 3, False),
        (3, 4, False),
        (4, 0, False),
    ]
    retained_rows = [(2, texts[2]), (3, f"Go!{filler}"), (4, None)]
    assert rows(decontaminate(docs_df, benchmark_df, rule)) == [
        (1, "Say now"),
        *retained_rows,
    ]
    assert rows(decontaminate(docs_df, benchmark_df, rule, drop=True)) == retained_rows
    assert "Exchange" not in get_physical_plan(
        decontaminate(docs_df, benchmark_df, rule)
    )


def test_empty_benchmark_leaves_documents_unchanged(spark):
    docs_df = documents(spark, {1: "some words", 2: None})
    assert rows(
        decontaminate(docs_df, spark.createDataFrame([], ITEMS_SCHEMA))
    ) == rows(docs_df)
