"""Test day-partitioned files, table recovery after failures and the shared scratch directory."""

import csv
import gzip
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from foreblock.session import temporary_settings
from foreblock.sources import workspace
from foreblock.sources.filesystem import Location
from foreblock.sources.stores import SnapshotTable, UpsertTable, merge_by_aggregates
from foreblock.sources.tables import read_table
from tests.support import (
    SimulatedFailure,
    assert_same_table,
    rows,
    fail_on_nth_call,
    task_totals,
)


def test_readers_never_see_uncommitted_snapshot(spark, tmp_path, monkeypatch):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert (table.version(), table.read().count()) == (None, 0)
    for version in range(1, 5):
        table.publish(spark.range(version), version)
    previous_snapshot_df = table.read()
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Location, "touch", fail_on_nth_call(Location.touch, 1))
        table.publish(spark.range(99), 5)
    assert (table.version(), table.read().count()) == (4, 4)
    table.publish(spark.range(98), 5)
    table.publish(spark.range(5), 5)
    table.publish(spark.range(99), 4)
    assert (table.read().count(), previous_snapshot_df.count()) == (5, 4)


def test_upserts_apply_exactly_once_across_failures_and_compactions(
    spark, tmp_path, monkeypatch
):
    def open_table(compact_every: int) -> UpsertTable:
        merge_fn = merge_by_aggregates(["id"], total=F.sum)
        return UpsertTable(
            spark, str(tmp_path), "id bigint, total bigint", merge_fn, compact_every
        )

    def make_batch(batch_id: int):
        return spark.range(2, numPartitions=1).withColumn(
            "total", lit(2**batch_id).cast("bigint")
        )

    batch_ids = [3, 0, 1, 5, 4, 2, 6]
    for batch_id in batch_ids:
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(Location, "touch", fail_on_nth_call(Location.touch, 1))
            open_table(2).upsert(make_batch(batch_id), batch_id)
        assert open_table(2).upsert(make_batch(batch_id), batch_id)
    table = open_table(3)
    assert not any(
        table.upsert(make_batch(batch_id), batch_id) for batch_id in batch_ids
    )
    assert rows(table.read()) == [(0, 127), (1, 127)]
    table.compact()
    assert rows(table.read()) == [(0, 127), (1, 127)]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    workspace.get_shared_dir(spark)
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
        workspace.CHECKPOINT_DIR: str(tmp_path),
    }
    with temporary_settings(spark, settings):
        files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_materialize_partitions_by_day_without_sorting(spark):
    df = spark.range(5000).selectExpr("id", "int(id % 17) AS day_idx")
    original_settings = spark.conf.getAll
    with task_totals(spark) as metrics:
        partitioned_df = workspace.materialize(df, "day_idx")
    assert_same_table(partitioned_df, df)
    assert metrics["memory"] == 0 and spark.conf.getAll == original_settings
