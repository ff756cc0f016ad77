"""Test that a sharded ALS fit matches a single-shard fit and adds little overhead."""

import numpy as np
import pyarrow as pa
import pytest

from foreblock.kernels.als import ShardKernel
from foreblock.operators import als
from foreblock.operators.als import AlsParams, Objective
from foreblock.session import RATINGS_PER_SHARD_KEY, temporary_settings
from foreblock.sources import workspace
from tests.support import assert_same_table

SIXTEEN_SHARDS = {RATINGS_PER_SHARD_KEY: 500}


@pytest.fixture(scope="module")
def ratings(spark):
    """Return ratings for 200 victims, each with 20 exclusive subnets and 20 shared with three other victims."""
    subnet_expr = (
        "if(id % 40 < 20, string(id), concat(id div 160, '-', id % 40)) AS subnet"
    )
    columns = (
        "6 AS target_day",
        "id div 40 AS victim_id",
        subnet_expr,
        "double(1 + id % 7) AS score",
    )
    return workspace.materialize(spark.range(8000).selectExpr(*columns))


def test_implicit_fit_does_not_materialize_partial_sums(spark, ratings, monkeypatch):
    params = AlsParams(Objective.IMPLICIT, iterations=2)
    stored_columns = []
    original_store = workspace._stored
    monkeypatch.setattr(
        workspace,
        "_stored",
        lambda df, *args: stored_columns.extend(df.columns)
        or original_store(df, *args),
    )
    with temporary_settings(spark, SIXTEEN_SHARDS):
        sharded_model = als.fit(ratings, params)
    assert "features" in stored_columns and "sums" not in stored_columns
    assert_same_table(
        sharded_model.as_table(), als.fit(ratings, params).as_table(), tolerance=1e-6
    )


def test_partial_sums_per_victim_span_few_shards(spark, ratings):
    params = AlsParams(iterations=1)
    with temporary_settings(spark, SIXTEEN_SHARDS):
        (iteration,) = als.iterate(ratings, params)
    assert 200 < iteration.gains.count() <= 2 * 200
    assert_same_table(
        iteration.model.as_table(), als.fit(ratings, params).as_table(), tolerance=1e-6
    )


@pytest.mark.parametrize("implicit", [False, True])
@pytest.mark.parametrize("counts", [(1, 9, 2, 4, 3), (1, 2), (5, 6)])
def test_partial_sum_size_is_bounded_by_victim_ratings_in_shard(counts, implicit):
    kernel = ShardKernel([], 5, 1.0, False, implicit)
    vectors = np.random.default_rng(0).normal(size=(9, 5))
    pairs = [
        (victim_id, subnet)
        for subnet in range(9)
        for victim_id in counts
        if subnet < victim_id
    ]
    rating_rows = [
        {"shard": 0, "victim_id": v, "subnet": str(s), "score": float(v + s)}
        for v, s in pairs
    ]
    subnet_factors = pa.table(
        {"subnet": list(map(str, range(9))), "features": vectors.tolist()}
    )
    partial_sums = kernel.partial_sums(
        kernel.pack(pa.Table.from_pylist(rating_rows)),
        subnet_factors,
        "subnet",
        "victim_id",
    )
    assert [len(sums) for sums in partial_sums["sums"].to_pylist()] == [
        8 * min(6 * count, 21) for count in counts
    ]
    for count, features in zip(
        counts, kernel.combine(partial_sums, "victim_id")["features"].to_pylist()
    ):
        x = vectors[:count]
        scores = count + np.arange(count)
        weights, targets = (scores, scores + 1) if implicit else (1, scores)
        np.testing.assert_allclose(
            features, np.linalg.solve(x.T * weights @ x + np.eye(5), x.T @ targets)
        )
