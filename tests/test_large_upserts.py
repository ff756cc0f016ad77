"""Test that an upsert table merges its changes in tasks of bounded size, regardless of table size."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from foreblock.session import ROWS_PER_SHARD_KEY, temporary_settings
from foreblock.sources.stores import UpsertTable, merge_by_aggregates
from tests.support import rows


def test_merge_limits_keys_per_partition(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "id bigint, total bigint",
        merge_by_aggregates(["id"], total=F.sum),
    )
    for batch_id in (1, 2):
        table.upsert(
            spark.range(100_000).selectExpr(
                "xxhash64(id) AS id", f"{batch_id}L AS total"
            ),
            batch_id,
        )
    with temporary_settings(
        spark, {ROWS_PER_SHARD_KEY: 10_000, "spark.sql.shuffle.partitions": 2}
    ):
        partition_stats = rows(
            table.read().groupBy(spark_partition_id(), "total").count()
        )
    _, totals, partition_sizes = zip(*partition_stats)
    assert set(totals) == {3} and sum(partition_sizes) == 100_000
    assert max(partition_sizes) <= 20_000
