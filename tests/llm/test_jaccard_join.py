import random

import numpy as np
import pytest

from foreblock.llm import queries
from foreblock.llm.jaccard_join import JaccardJoin, without_near_duplicates
from foreblock.llm.kernels.count_tree import CountTree
from tests.llm import brute_force, made_up
from tests.llm.support import SIZINGS, TINY_SIZING, documents, read_corpus
from tests.support import rows


def expected_components(sets: dict[int, frozenset], edges) -> list[tuple]:
    return sorted(
        (doc_id, len(sets[doc_id]), label)
        for doc_id, label in brute_force.components(sets, edges).items()
    )


def test_count_tree_returns_exactly_the_points_meeting_threshold():
    rng = np.random.default_rng(0)
    centroids = rng.poisson(rng.uniform(1, 6, (30, 1)), (30, 24))
    points = centroids[rng.integers(0, 30, 900)] + rng.poisson(0.3, (900, 24))
    sizes = points.sum(axis=1)
    candidate_mask = rng.random(900) < 0.9
    tree = CountTree(np.arange(900), points, sizes)
    for point, size in zip(points[:60], sizes):
        overlap = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(
            (100 * overlap >= 75 * (size + sizes - overlap)) & candidate_mask
        )
        assert sorted(tree.search(point, size, 75, candidate_mask)) == expected.tolist()
        assert len(expected) < 200


@pytest.mark.parametrize(
    ("width", "percent", "sizing"),
    [(5, 75, "ordinary"), (5, 75, "tiny"), (2, 40, "tiny")],
)
def test_edges_duplicates_and_components_match_brute_force(
    spark, width, percent, sizing
):
    corpus = made_up.corpus(percent)
    sets = brute_force.shingle_sets(corpus, width)
    edges = brute_force.jaccard_pairs(sets, percent)
    canonical_ids = {
        doc_id: min(other for other in sets if sets[other] == shingles)
        for doc_id, shingles in sets.items()
        if shingles
    }
    duplicates = {
        doc_id: canonical_id
        for doc_id, canonical_id in canonical_ids.items()
        if canonical_id != doc_id
    }

    join = JaccardJoin(documents(spark, corpus), width, percent, SIZINGS[sizing])
    assert rows(join.components()) == expected_components(sets, edges)
    assert rows(join.copies()) == sorted(duplicates.items())
    assert rows(join.links()) == sorted(
        (*pair, score) for pair, score in edges.items() if not duplicates.keys() & pair
    )


def test_threshold_is_inclusive_and_keeps_one_row_per_component(spark):
    texts = [
        (7, "a b c"),
        (3, "A b c d"),
        (3, "A b c d"),
        (9, "a b e"),
        (5, " "),
        (6, " "),
        (None, "a b c"),
    ]
    deduplicated_df = without_near_duplicates(documents(spark, texts), width=1).fillna(
        0
    )
    assert rows(deduplicated_df) == [
        (0, "a b c"),
        (3, "A b c d"),
        (5, " "),
        (6, " "),
        (9, "a b e"),
    ]


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of sets in each tile passed to ``JaccardJoin._join``."""
    sizes, original_join = [], JaccardJoin._join

    def record_and_join(self, tiles_df, *args):
        sizes.extend(
            tile["count"] for tile in tiles_df.groupBy("cell", "tile").count().collect()
        )
        return original_join(self, tiles_df, *args)

    monkeypatch.setattr(JaccardJoin, "_join", record_and_join)
    return sizes


def test_splits_large_near_duplicate_and_template_groups_without_all_pairs_join(
    spark, tile_sizes
):
    rng = random.Random(2)
    original = made_up.words(rng, 100)
    template = made_up.words(rng, 84)
    near_duplicates = {
        n: " ".join([*original[: n % 100], f"edit{n}", *original[n % 100 + 1 :]])
        for n in range(600)
    }
    templated = {
        n: " ".join([*template, *(f"field{n}-{field}" for field in range(20))])
        for n in range(600, 1200)
    }
    components_df = JaccardJoin(
        documents(spark, near_duplicates | templated), sizing=TINY_SIZING
    ).components()
    assert rows(components_df.drop("n_shingles")) == [
        *((n, 0) for n in near_duplicates),
        *((n, n) for n in templated),
    ]
    assert max(tile_sizes) <= 3 * TINY_SIZING.cell_sets
    assert sum(tile_sizes) <= 8 * len(near_duplicates)


def test_report_matches_brute_force(spark, data_dir):
    sets = brute_force.shingle_sets(read_corpus(data_dir), 5)
    expected = expected_components(sets, brute_force.jaccard_pairs(sets, 75))
    assert rows(queries.jaccard_components(spark, data_dir)) == expected
