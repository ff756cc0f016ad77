"""Skew-resistant joins for data where one victim or subnet accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle. That doesn't hold
for joins with a per-key aggregate, which is already partitioned by the join key, so those joins are salted here.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from foreblock.functions.sequences import explode_range
from foreblock.operators.keys import OTHER_SIDE
from foreblock.session import run_concurrently, parallelism, rows_per_shard
from foreblock.sources.workspace import checkpoint

MAX_BROADCAST_ROWS = 100_000
MAX_SKEWED_KEYS = 50_000
_MIN_ROWS_PER_TASK = 20_000
_SHARDS_PER_TASK = 2
_BYTES_PER_NARROW_ROW = 6


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger DataFrames use a shuffle join, where the checkpoint allows Spark to split skewed partitions.
    """
    df = checkpoint(df)
    return broadcast(df) if df.count() <= max_rows else df


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count where Spark can't: the session's full parallelism, or less for small inputs."""
    return max(1, min(parallelism(spark), math.ceil(row_count / _MIN_ROWS_PER_TASK)))


def choose_bounded_partition_count(spark: SparkSession, row_count: int) -> int:
    """Like :func:`choose_partition_count`, but exceed the session's parallelism if needed to cap rows per task."""
    return max(
        choose_partition_count(spark, row_count),
        math.ceil(row_count / _max_rows_per_task(spark)),
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Apply :func:`choose_partition_count` to a stored table's estimated row count.

    Returns at least one partition per core, because the downstream steps are expensive.
    """
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        choose_partition_count(spark, _estimate_row_count(df)),
    )


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], source_df: DataFrame
) -> DataFrame:
    """Repartition ``df`` by ``keys`` if its file-backed source, ``source_df``, may be too large for one task.

    Otherwise an aggregation holds every key of a file split, and then of a partition, and both grow with the table.
    """
    spark = df.sparkSession
    row_count = _estimate_row_count(source_df)
    return (
        df
        if row_count <= _max_rows_per_task(spark)
        else df.repartition(choose_bounded_partition_count(spark, row_count), *keys)
    )


def count_total_and_max_key_rows(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and the maximum row count per key."""
    total_rows, max_key_rows = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    return total_rows or 0, max_key_rows or 0


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame | None:
    """Return the keys with more than ``spark.foreblock.rowsPerShard`` rows and the number of ``_shards`` each needs.

    The result has a broadcast hint, or is None if no key is skewed. Only the ``MAX_SKEWED_KEYS`` largest keys are
    returned: any other has under ``1 / MAX_SKEWED_KEYS`` of the rows and needs no special handling. Tables of only
    about one shard aren't scanned. If a ``weight`` column is given, its sum is used instead of the row count.
    """
    shard_size = rows_per_shard(df.sparkSession)
    if (
        weight is None
        and _estimate_size_in_bytes(df) < shard_size * _BYTES_PER_NARROW_ROW
    ):
        return None
    row_count = count("*") if weight is None else F.sum(weight)
    skewed_keys = (
        df.groupBy(*keys)
        .agg(ceil(row_count / shard_size).alias("_shards"))
        .filter(col("_shards") > 1)
    )
    top_keys = (
        skewed_keys.orderBy(desc("_shards"), *keys).limit(MAX_SKEWED_KEYS).toArrow()
    )
    return (
        broadcast(df.sparkSession.createDataFrame(top_keys, skewed_keys.schema))
        if top_keys.num_rows
        else None
    )


def split_skewed_rows(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split a materialized DataFrame into non-skewed rows and skewed rows (or None), using :func:`find_skewed_keys`."""
    skewed_keys = find_skewed_keys(df, keys)
    return (df, None) if skewed_keys is None else split_by_keys(df, skewed_keys, keys)


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(unmatched, matched)`` rows by whether their key is in ``keys_df``."""
    return tuple(
        df.join(keys_df, list(keys), how).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )


class SaltedJoiner:
    """Join on ``keys``, salting the keys that are skewed in ``df``.

    A skewed key's rows are sharded by a hash of ``across``, so task retries are deterministic, and the other side
    is replicated once per shard. Without skewed keys, a regular join is used. An instance can be reused for any
    number of joins of ``df`` or of DataFrames derived from it.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        across: Sequence[str],
        weight: str | None = None,
    ):
        self._keys = list(keys)
        self._across = across
        self._heavy = find_skewed_keys(df, keys, weight)
        self.join_keys = self._keys if self._heavy is None else [*keys, "_shard"]

    def join(self, df: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner or left (outer, semi or anti) join with a DataFrame that has few rows per key."""
        return (
            self.split(df).join(self.repeat(other), self.join_keys, how).drop("_shard")
        )

    @contextmanager
    def pinned(self, df: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Cache ``df`` partitioned and sorted, and yield an inner :meth:`join` that shuffles only the other side."""
        keys = self.join_keys
        num_partitions = estimate_partition_count(df)
        cached_df = (
            self.split(df)
            .repartition(num_partitions, *keys)
            .sortWithinPartitions(*keys)
            .persist()
        )

        def join(other: DataFrame) -> DataFrame:
            return cached_df.join(
                self.repeat(other).repartition(num_partitions, *keys).hint("merge"),
                keys,
            ).drop("_shard")

        try:
            cached_df.count()
            yield join
        finally:
            cached_df.unpersist()

    def split(self, df: DataFrame) -> DataFrame:
        """Salt the large side of a join on :attr:`join_keys`."""
        return self._with_shard(df, pmod(xxhash64(*self._across), col("_shards")))

    def repeat(self, other: DataFrame) -> DataFrame:
        """Replicate the small side of a join on :attr:`join_keys` once per shard."""
        return self._with_shard(other, explode_range(0, col("_shards") - 1))

    def _with_shard(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._heavy is None:
            return df
        with_shard_counts = df.join(self._heavy, self._keys, "left").fillna(
            {"_shards": 1}
        )
        return with_shard_counts.withColumn("_shard", salt).drop("_shards")


def build_salted_joiners(
    pairs: DataFrame, by: Sequence[str] = ()
) -> dict[str, SaltedJoiner]:
    """Build salted joiners for victim-subnet pairs on ``victim_id`` and on ``subnet``, each combined with ``by``."""
    factories = (
        partial(SaltedJoiner, pairs, [*by, join_key], across=[salt_col])
        for join_key, salt_col in OTHER_SIDE.items()
    )
    return dict(zip(OTHER_SIDE, run_concurrently(pairs.sparkSession, *factories)))


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    across: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a single join with :class:`SaltedJoiner`. ``df`` is scanned twice, so it should be cheap to read."""
    return SaltedJoiner(df, keys, across).join(df, other, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_keys: DataFrame | None = None,
) -> DataFrame:
    """Inner-join materialized DataFrames that may both have many rows for the same key.

    Such a key's input size understates its output, so Spark wouldn't split its partition and would even coalesce it.
    ``right`` needn't be materialized if ``right_keys`` is materialized and has the same row count per key.
    """
    tiled_dfs = assign_tiles(left, right, keys, right_keys)
    join_keys = [
        name for name in (*keys, "_row", "_column") if name in tiled_dfs[0].columns
    ]
    tiled_left, tiled_right = (
        df.repartition(parallelism(left.sparkSession), *join_keys) for df in tiled_dfs
    )
    return tiled_left.join(tiled_right.hint("merge"), join_keys).drop("_row", "_column")


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_keys: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split each key whose join output exceeds ``spark.foreblock.rowsPerShard`` into a grid of tiles about that size.

    Left rows are replicated to every tile in their ``_row``, and right rows to every tile in their ``_column``.
    If no key exceeds the limit, the inputs are returned unchanged.
    """
    tile_size = rows_per_shard(left.sparkSession)

    def count_splits(size_col: str, other_size_col: str) -> Column:
        return ceil(
            col(size_col)
            / greatest(lit(math.sqrt(tile_size)), tile_size / col(other_size_col))
        )

    left_counts = left.groupBy(*keys).agg(count("*").cast("double").alias("_left"))
    key_counts = left_counts.join(
        (right_keys or right).groupBy(*keys).agg(count("*").alias("_right")), list(keys)
    )
    skewed_keys = key_counts.filter(col("_left") * col("_right") > tile_size)
    grid_shape = count_splits("_left", "_right").alias("_row"), count_splits(
        "_right", "_left"
    ).alias("_column")
    grids = broadcast_if_small(skewed_keys.select(*keys, *grid_shape))
    if grids.isEmpty():
        return left, right

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        joined_df = df.join(grids, list(keys), "left").fillna(
            1, [salt_col, replica_col]
        )
        salt = pmod(xxhash64(*df.columns), col(salt_col))
        return joined_df.withColumn(salt_col, salt).withColumn(
            replica_col, explode_range(0, col(replica_col) - 1)
        )

    return salt_and_replicate(left, "_row", "_column"), salt_and_replicate(
        right, "_column", "_row"
    )


def _max_rows_per_task(spark: SparkSession) -> int:
    return max(_MIN_ROWS_PER_TASK, _SHARDS_PER_TASK * rows_per_shard(spark))


def _estimate_row_count(df: DataFrame) -> int:
    return min(_estimate_size_in_bytes(df), sys.maxsize) // _BYTES_PER_NARROW_ROW


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is based on its file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
