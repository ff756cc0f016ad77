import numpy as np
import pytest

from foreblock.llm.kernels.arrays import MIX_MULTIPLIERS
from foreblock.llm.kernels.texts import rolling_hashes
from foreblock.llm.substring_dedup import (
    remove_repeated_windows,
    without_repeated_windows,
)
from tests.llm import brute_force, made_up
from tests.llm.support import SIZINGS, collect_by_key, documents, pairs
from tests.support import rows


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    tokens = np.random.default_rng(0).integers(0, 2**64, 30, dtype=np.uint64)
    expected = [
        sum(
            int(token) * int(MIX_MULTIPLIERS[0]) ** power
            for power, token in enumerate(tokens[start : start + 7][::-1])
        )
        % 2**64
        for start in range(24)
    ]
    assert rolling_hashes(tokens, 7).tolist() == expected
    assert len(rolling_hashes(tokens[:4], 7)) == 0


@pytest.mark.parametrize(
    ("width", "sizing"), [(20, "ordinary"), (20, "tiny"), (1, "ordinary"), (3, "tiny")]
)
def test_removed_words_match_brute_force(spark, width, sizing):
    corpus = made_up.corpus(width)
    result = collect_by_key(
        remove_repeated_windows(documents(spark, corpus), width, SIZINGS[sizing])
    )
    assert result.keys() == corpus.keys()
    for doc_id, removed in brute_force.repeated_word_positions(corpus, width).items():
        row, words = result[doc_id], brute_force.split_on_whitespace(corpus[doc_id])
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert pairs(row["removed"]) == brute_force.intervals(removed)
        assert brute_force.split_on_whitespace(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert removed or row["text"] == corpus[doc_id]


def test_dedup_preserves_whitespace_and_recomputes_n_chars(spark):
    data = [
        (1, "a b c", 5),
        (2, "x\ta  b\nc y\n\nz", 13),
        (3, "a b c", 5),
        (4, "a b", 99),
    ]
    docs = spark.createDataFrame(data, "doc_id int, text string, n_chars int")
    deduplicated = without_repeated_windows(docs, width=3)
    assert deduplicated.dtypes == docs.dtypes
    assert rows(deduplicated) == [(1, "a b c", 5), (2, "x\ty\n\nz", 6), (4, "a b", 99)]


def test_deduplicates_ids_and_leaves_null_id_rows_unchanged(spark):
    docs = documents(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, None),
            (2, "a b c"),
            (2, "a a"),
            (None, "a b"),
            (None, "a b"),
        ],
    )
    result = remove_repeated_windows(docs, width=2).select("doc_id", "text").fillna(0)
    assert rows(result) == [(0, "a b"), (0, "a b"), (1, "a b"), (2, "c")]
