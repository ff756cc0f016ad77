"""Test that jobs recover from executor loss without relying on executor-local data."""

import pytest
from foreblock.operators.graphs import subnet_threat_rank
from foreblock.operators.ranking import build_blacklists
from foreblock.queries import inputs
from foreblock.sources import workspace
from tests.support import assert_same_table


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle output and drop all cached blocks, as happens when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def full_ranking(spark, folder):
    return build_blacklists(inputs.ratings(spark, folder), None)


def threat_rank(spark, folder):
    return subnet_threat_rank(inputs.records(spark, folder), iterations=5)


@pytest.mark.parametrize("job", [full_ranking, threat_rank])
def test_job_recovers_from_executor_loss_after_each_checkpoint(
    spark, odd_dir, tiny_shards, monkeypatch, job
):
    expected = job(spark, odd_dir).toArrow()
    read_parquet = workspace.read_parquet

    def read_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return read_parquet(*args)

    monkeypatch.setattr(workspace, "read_parquet", read_after_executor_loss)
    result = job(spark, odd_dir)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_table(result, expected, tolerance=1e-6)
