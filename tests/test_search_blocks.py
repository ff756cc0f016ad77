"""Test that a multi-block factor search shuffles vectors only for the blocks searched for a victim."""

import numpy as np
import pyarrow as pa

from foreblock.operators.factor_search import top_subnets
from foreblock.session import VECTORS_PER_BLOCK_KEY, temporary_settings
from foreblock.sources.workspace import materialize
from tests.support import rows, task_totals


def test_block_partitioning_does_not_shuffle_vectors(spark):
    rng = np.random.default_rng(0)
    victim_vectors = rng.normal(size=(4, 16))
    subnet_vectors = rng.normal(size=(6000, 16)) * rng.lognormal(size=(6000, 1))
    ranked_subnets = np.argsort(-victim_vectors @ subnet_vectors.T)
    victims_df, subnets_df, excluded_df = (
        materialize(spark.createDataFrame(pa.table(columns)))
        for columns in (
            {"victim_id": range(4), "features": victim_vectors.tolist()},
            {
                "subnet": list(map(str, range(6000))),
                "features": subnet_vectors.tolist(),
            },
            {"victim_id": range(4), "subnet": list(map(str, ranked_subnets[:, 0]))},
        )
    )
    with temporary_settings(spark, {VECTORS_PER_BLOCK_KEY: 50}), task_totals(
        spark
    ) as metrics:
        actual = rows(
            top_subnets(victims_df, subnets_df, 3, skip=excluded_df).select(
                "victim_id", "rank", "subnet"
            )
        )
    assert actual == [
        (victim_id, rank, str(ranked_subnets[victim_id, rank]))
        for victim_id in range(4)
        for rank in (1, 2, 3)
    ]
    assert metrics["bytes"] < subnet_vectors.nbytes / 2
