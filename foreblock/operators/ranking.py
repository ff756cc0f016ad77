"""Skew-aware ranking and running totals within groups."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from foreblock.operators.keys import ENTRY_KEYS, LIST_KEYS
from foreblock.operators.skew import (
    MAX_BROADCAST_ROWS,
    estimate_partition_count,
    split_by_keys,
    split_skewed_rows,
)
from foreblock.session import rows_per_shard, shuffle_partitions
from foreblock.sources.workspace import checkpoint, materialize

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def blacklist_sort_order(*metric_cols: str) -> list[Column]:
    """Return the sort order for all blacklists: metrics descending with nulls last, then subnet ascending."""
    return [*(desc_nulls_last(name) for name in metric_cols), asc("subnet")]


def window_by_keys(keys: Sequence[Column | str]) -> WindowSpec:
    """Partition a window by ``keys``, hash first, as Spark's sort is fast only when the leading column differs."""
    return Window.partitionBy(xxhash64(*keys), *keys)


def build_blacklists(
    ratings: DataFrame, k: int | None, by: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Rank each victim's subnets per day and keep the top ``k``, or all of them if ``k`` is None."""
    keys = [*by, *LIST_KEYS]
    order = blacklist_sort_order(score)
    return (
        with_row_number(ratings, keys, order)
        if k is None
        else top_k(ratings, keys, order, k)
    )


def build_sweep_blacklists(
    pairs: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    k: int,
    by: Sequence[str],
) -> DataFrame:
    """Compute ``build_blacklists(score_fn(pairs), k, by)``, where ``score_fn`` scores materialized pairs once per run.

    Non-skewed pairs are repartitioned by list key before being exploded per run, so shuffle size doesn't grow with
    the number of runs. Skewed lists stay distributed until :func:`top_k` prunes them to the pairs selected by any run.
    Those are repartitioned with the rest, so each list is co-located and can be aggregated without another shuffle.
    """
    candidates, skewed_df = split_skewed_rows(pairs, LIST_KEYS)
    if skewed_df is not None:
        top_entries = build_blacklists(score_fn(skewed_df), k, by).select(*ENTRY_KEYS)
        candidates = candidates.unionByName(
            skewed_df.join(top_entries, list(ENTRY_KEYS), "left_semi")
        )
    partitioned_df = candidates.repartition(estimate_partition_count(pairs), *LIST_KEYS)
    return _window_top_k(
        score_fn(partitioned_df), [*by, *LIST_KEYS], blacklist_sort_order("score"), k
    )


def build_sweep_entries(
    pairs: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    k: int,
    by: Sequence[str],
) -> DataFrame:
    """Return the entries of :func:`build_sweep_blacklists` without ranks, which backtests don't need.

    Lists with at most ``k`` pairs need no truncation, so they skip the sort and shuffle. This helps if few are longer.
    """
    long_lists = checkpoint(pairs.groupBy(*LIST_KEYS).count().filter(col("count") > k))
    if long_lists.count() > MAX_BROADCAST_ROWS:
        return build_sweep_blacklists(pairs, score_fn, k, by).drop("rank")
    short_list_pairs, long_list_pairs = split_by_keys(
        pairs, broadcast(long_lists), LIST_KEYS
    )
    return score_fn(short_list_pairs).unionByName(
        build_sweep_blacklists(long_list_pairs, score_fn, k, by).drop("rank")
    )


def collect_ranked_entries(lists: DataFrame) -> DataFrame:
    """Aggregate each ranked list into one row with ``entries`` sorted by rank. List length must be bounded."""
    entry_cols = ("rank", "subnet", "score")
    entries = sort_array(collect_list(struct(*entry_cols))).alias("entries")
    return lists.groupBy(*lists.drop(*entry_cols).columns).agg(entries)


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    across: str = "subnet",
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``. The sort order must have no ties.

    Each task keeps only its local top ``k`` per group before the shuffle, so a group shuffles at most ``k`` rows
    per task. If that could still be too many, skewed groups are first salted by a hash of ``across`` and reduced
    to the top ``k`` per shard. Non-skewed groups are always shuffled once.
    """
    spark = df.sparkSession
    if k * shuffle_partitions(spark) > rows_per_shard(spark):
        df, skewed_df = split_skewed_rows(materialize(df), keys)
        if skewed_df is not None:
            salt = pmod(xxhash64(across), lit(max(2, rows_per_shard(spark) // k)))
            df = df.unionByName(
                _window_top_k(skewed_df, [*keys, salt], order, k).drop("rank")
            )
    return _window_top_k(df, keys, order, k)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Add a ``row_number`` within each group, without requiring a group to fit in a single task."""
    numbered_df = with_running_totals(df, keys, order, {name: lit(1)})
    return numbered_df.withColumn(name, col(name).cast("int"))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a running total of each expression per group. Keys must not be null, and the sort order must have no ties.

    Non-skewed groups use a window function. Skewed groups are range-partitioned and summed per partition.
    """
    if not keys:
        return with_running_totals(
            df.withColumn("_all", lit(0)), ["_all"], order, exprs
        ).drop("_all")
    non_skewed_df, skewed_df = split_skewed_rows(materialize(df), keys)
    totals = _window_running_totals(non_skewed_df, keys, order, exprs)
    return (
        totals
        if skewed_df is None
        else totals.unionByName(
            _range_partitioned_running_totals(skewed_df, keys, order, exprs)
        )
    )


def _window_top_k(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column], k: int
) -> DataFrame:
    if k < 1:
        raise ValueError(f"the list length must be at least 1, got {k}")
    _ensure_group_limit_threshold(df.sparkSession, k)
    return df.withColumn(
        "rank", row_number().over(window_by_keys(keys).orderBy(*order))
    ).filter(col("rank") <= k)


def _window_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    exprs: Mapping[str, Column],
) -> DataFrame:
    cumulative_window = (
        window_by_keys(keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.sum(expr).over(cumulative_window) for name, expr in exprs.items()}
    )


def _range_partitioned_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals per range partition, offset by the group's total from preceding partitions.

    Range boundaries are sampled, so the partitions are materialized: both steps and any retry must see the same ones.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in exprs}
    # Only a partition's first group can start in an earlier partition, so there is at most one offset row for each.
    offsets = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(*(F.sum(expr).alias(offset_cols[name]) for name, expr in exprs.items()))
        .withColumns(
            {
                column: F.sum(column).over(preceding_window)
                for column in offset_cols.values()
            }
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    return (
        _window_running_totals(partitioned_df, [*keys, "_range"], order, exprs)
        .join(broadcast(offsets), [*keys, "_range"], "left")
        .select(
            *df.columns,
            *(
                (col(name) + coalesce(offset_cols[name], lit(0))).alias(name)
                for name in exprs
            ),
        )
    )


def _ensure_group_limit_threshold(spark: SparkSession, k: int) -> None:
    """Raise the threshold for pre-shuffle group limits (default 1000) to at least ``k``. Spark reads it lazily."""
    if int(spark.conf.get(_GROUP_LIMIT_THRESHOLD)) < k:
        spark.conf.set(_GROUP_LIMIT_THRESHOLD, k)
