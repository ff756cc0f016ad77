"""Evaluate blacklists against the attacks on their target day.

An attack is a distinct (victim, address, date) in the target day's file. It is a hit if the victim's blacklist for
that day contains its subnet, so three hosts in one listed subnet count as three hits.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    when,
)

from foreblock.functions.sequences import explode_range, explode_values
from foreblock.operators.keys import ENTRY_KEYS
from foreblock.operators.records import deduplicate_attacks
from foreblock.schedule import Schedule

_RUNS_PER_MASK = 64


def filter_target_days(df: DataFrame, schedule: Schedule) -> DataFrame:
    """Filter to the schedule's target days and rename ``day_idx`` to ``target_day``."""
    held_out = df.filter(
        col("day_idx").between(schedule.first_target, schedule.last_day)
    )
    return held_out.withColumnRenamed("day_idx", "target_day")


def ground_truth(records: DataFrame, schedule: Schedule) -> DataFrame:
    """Return the distinct attacks on each target day, with their subnets."""
    return filter_target_days(deduplicate_attacks(records), schedule)


def subnet_ground_truth(
    sighting_counts: DataFrame, schedule: Schedule, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ground truth per blacklist entry, counting the ``attacks`` it would block and their ``dates``."""
    grouped = filter_target_days(sighting_counts, schedule).groupBy(*by, *ENTRY_KEYS)
    return grouped.agg(F.sum("hosts").alias("attacks"), count("*").alias("dates"))


def match_attacks(entries: DataFrame, attacks: DataFrame) -> DataFrame:
    """Join each attack from :func:`ground_truth` to every entry that blocks it."""
    return entries.join(attacks, list(ENTRY_KEYS))


def with_attack_counts(entries: DataFrame, truth: DataFrame) -> DataFrame:
    """Add ``attacks``, the number of attacks each entry would block.

    Parameter sweeps call this before replicating and ranking the pairs, so they join once instead of once per run.
    """
    attack_counts = truth.drop("dates")
    return entries.join(
        attack_counts, attack_counts.drop("attacks").columns, "left"
    ).fillna({"attacks": 0})


def with_hits(truth: DataFrame, blacklists: DataFrame) -> DataFrame:
    """Add ``hits`` to each ground truth row: its attack count if it is blacklisted, otherwise 0."""
    joined = truth.join(
        blacklists.select(*ENTRY_KEYS, lit(True).alias("listed")),
        list(ENTRY_KEYS),
        "left",
    )
    return joined.withColumn(
        "hits", when(col("listed"), col("attacks")).otherwise(0)
    ).drop("listed")


def build_run_grid(spark: SparkSession, **param_grid: Iterable) -> DataFrame:
    """Return one row per parameter combination, or a single row with no columns if no parameters are given."""
    runs = spark.range(1, numPartitions=1).select()
    for name, values in param_grid.items():
        runs = runs.withColumn(name, explode_values(values))
    return runs


def explode_target_days(runs: DataFrame, schedule: Schedule) -> DataFrame:
    return runs.withColumn(
        "target_day", explode_range(schedule.first_target, schedule.last_day)
    )


def hit_counts(entries: DataFrame, runs: DataFrame, schedule: Schedule) -> DataFrame:
    """Compute ``predictions``, ``used_entries`` and ``hit_count`` per run and target day, defaulting to 0.

    ``entries`` must come from :func:`with_attack_counts` and include the columns of ``runs``.
    """
    grid = explode_target_days(runs, schedule)
    return fill_grid(grid, _count_hits(entries, grid.columns))


def with_attack_volumes(report: DataFrame, truth: DataFrame) -> DataFrame:
    """Add each day's ``true_attacks``, and ``true_subnet_attacks``: their distinct (victim, subnet, date)."""
    volumes = truth.groupBy("target_day").agg(
        F.sum("attacks").alias("true_attacks"),
        F.sum("dates").alias("true_subnet_attacks"),
    )
    # Small enough to broadcast: one row per target day.
    return fill_grid(report, broadcast(volumes))


def backtest(
    blacklists: DataFrame,
    truth: DataFrame,
    runs: DataFrame,
    schedule: Schedule,
    repeats: bool = False,
) -> DataFrame:
    """Compute hit counts for the given blacklists, along with prediction and attack volumes.

    Entries must be unique within a run unless ``repeats`` is set, in which case duplicates count once.
    """
    if repeats:
        return with_attack_volumes(
            _distinct_hit_counts(blacklists, truth, runs, schedule), truth
        )
    return with_attack_volumes(
        hit_counts(with_attack_counts(blacklists, truth), runs, schedule), truth
    )


def fill_grid(grid: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join ``counts`` to ``grid`` on their common columns, filling missing counts with 0."""
    join_keys = [name for name in grid.columns if name in counts.columns]
    metric_cols = counts.drop(*join_keys).columns
    return (
        grid.join(counts, join_keys, "left")
        .fillna(0, subset=metric_cols)
        .select(*grid.columns, *metric_cols)
    )


def _distinct_hit_counts(
    blacklists: DataFrame, truth: DataFrame, runs: DataFrame, schedule: Schedule
) -> DataFrame:
    """Compute :func:`hit_counts` over each run's distinct entries, with one shuffle and no sort.

    Each entry is aggregated to its attack count and a bitmask of the runs that list it. Entries with the same
    bitmask are summed before the per-run totals are computed.
    """
    grid = explode_target_days(runs, schedule)
    attack_counts = truth.drop("dates")
    keys = attack_counts.drop("attacks").columns
    run_index = col("place")
    mask_index = expr(f"place div {_RUNS_PER_MASK}")
    run_bit = expr(f"shiftleft(1L, place % {_RUNS_PER_MASK})")
    row_index = (
        row_number().over(Window.partitionBy("target_day").orderBy(*grid.columns)) - 1
    )
    # Small enough to broadcast: one row per report row.
    indexed_grid = broadcast(grid.withColumn("place", row_index))
    run_entries = blacklists.join(indexed_grid, grid.columns).select(*keys, "place")
    masks = (
        bit_or(when(mask_index == i, run_bit))
        for i in range(runs.count() // _RUNS_PER_MASK + 1)
    )
    # Each task reads a single run's blacklists, so map-side aggregation would barely reduce the shuffle.
    combined = run_entries.unionByName(
        attack_counts, allowMissingColumns=True
    ).repartition(*keys)
    entries = combined.groupBy(*keys).agg(
        array(*masks).alias("masks"), F.sum("attacks").alias("attacks")
    )
    per_mask = _count_hits(entries, ["target_day", "masks"])
    totals = (
        F.sum(name).alias(name) for name in per_mask.drop("target_day", "masks").columns
    )
    per_run = per_mask.join(indexed_grid, "target_day").filter(
        col("masks")[mask_index.cast("int")].bitwiseAND(run_bit) != 0
    )
    return fill_grid(grid, per_run.groupBy(*grid.columns).agg(*totals))


def _count_hits(entries: DataFrame, by: Sequence[str]) -> DataFrame:
    return entries.groupBy(*by).agg(
        count("*").alias("predictions"),
        count_if(col("attacks") > 0).alias("used_entries"),
        F.sum("attacks").alias("hit_count"),
    )
