"""Significance tests and ranking metrics for comparing experiments.

``entries`` has one row per experiment, target day, victim and subnet, and ``truth`` comes from
:func:`foreblock.operators.evaluation.subnet_ground_truth`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, log2, sqrt, try_divide

from foreblock.operators.evaluation import explode_target_days, with_attack_counts
from foreblock.operators.keys import ENTRY_KEYS, LIST_KEYS, SUBNET, VICTIM
from foreblock.operators.ranking import build_blacklists, with_row_number
from foreblock.schedule import Schedule
from foreblock.sources.workspace import materialize

_EXPERIMENT_PAIR_COLUMNS = ["experiment_a", "experiment_b"]


def signed_rank_tests(entries: DataFrame, truth: DataFrame) -> DataFrame:
    """Run a Wilcoxon signed-rank test for each pair of experiments, on the victims and days both have lists for.

    A victim's difference is its hits under ``experiment_a`` minus its hits under ``experiment_b``. ``z`` uses the
    ranks of these differences, so a few large victims can't dominate. ``z`` is null if all differences are zero.

    Victims are aggregated by absolute difference before ranking; n hits allow at most about sqrt(2n) distinct values.
    """
    hits = materialize(
        with_attack_counts(entries, truth)
        .groupBy("experiment", *LIST_KEYS)
        .agg(F.sum("attacks").alias("hits"))
    )
    hits_a, hits_b = (
        hits.toDF(f"experiment_{suffix}", *LIST_KEYS, f"hits_{suffix}")
        for suffix in "ab"
    )
    paired_hits = hits_a.join(hits_b, list(LIST_KEYS)).filter(
        col("experiment_a") < col("experiment_b")
    )
    victim_diffs = paired_hits.groupBy(*_EXPERIMENT_PAIR_COLUMNS, VICTIM).agg(
        F.sum(col("hits_a") - col("hits_b")).alias("difference")
    )

    difference, wins, losses, rank = map(col, ("difference", "wins", "losses", "rank"))
    outcomes = {
        "wins": difference > 0,
        "losses": difference < 0,
        "ties": difference == 0,
    }
    by_abs_diff = victim_diffs.groupBy(
        *_EXPERIMENT_PAIR_COLUMNS, F.abs(difference).alias("size")
    )
    outcome_counts = (
        count_if(condition).alias(name) for name, condition in outcomes.items()
    )
    counts = by_abs_diff.agg(count("*").alias("victims"), *outcome_counts)
    max_rank = F.sum(wins + losses).over(
        Window.partitionBy(*_EXPERIMENT_PAIR_COLUMNS).orderBy("size")
    )
    ranked = counts.withColumn("rank", max_rank - (wins + losses - 1) / 2)
    return ranked.groupBy(*_EXPERIMENT_PAIR_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("victims", *outcomes)),
        (F.sum((wins - losses) * col("size")) / F.sum("victims")).alias(
            "mean_difference"
        ),
        try_divide(
            F.sum((wins - losses) * rank), sqrt(F.sum((wins + losses) * rank * rank))
        ).alias("z"),
    )


def ranking_quality(
    entries: DataFrame, truth: DataFrame, experiments: DataFrame, schedule: Schedule
) -> DataFrame:
    """Compute ranking metrics per experiment and day, treating that day's attacking subnets as relevant.

    ``cases`` counts the victims that have a list and were attacked that day. ``mrr``, ``mean_ap`` and ``ndcg`` are
    their mean reciprocal rank, mean average precision and mean normalised discounted cumulative gain, or null if
    there are no cases.
    """
    group_keys = ["experiment", *LIST_KEYS]
    discount = 1 / log2(col("rank") + 1)
    relevant = materialize(truth.select(*ENTRY_KEYS))
    ideal_rankings = with_row_number(relevant, LIST_KEYS, [asc(SUBNET)]).groupBy(
        *LIST_KEYS
    )
    ideal_stats = ideal_rankings.agg(
        count("*").alias("relevant"), F.sum(discount).alias("ideal_gain")
    )

    ranked = build_blacklists(entries, None, by=["experiment"])
    hits = with_row_number(
        ranked.join(relevant, list(ENTRY_KEYS), "left_semi"),
        group_keys,
        [asc("rank")],
        "found",
    )
    hit_stats = hits.groupBy(*group_keys).agg(
        (1 / F.min("rank")).alias("reciprocal_rank"),
        F.sum(col("found") / col("rank")).alias("precisions"),
        F.sum(discount).alias("gain"),
    )
    cases = (
        ranked.select(*group_keys)
        .distinct()
        .join(ideal_stats, list(LIST_KEYS))
        .join(hit_stats, group_keys, "left")
        .fillna(0.0)
    )
    metrics = cases.groupBy("experiment", "target_day").agg(
        count("*").alias("cases"),
        avg("reciprocal_rank").alias("mrr"),
        avg(col("precisions") / col("relevant")).alias("mean_ap"),
        avg(col("gain") / col("ideal_gain")).alias("ndcg"),
    )
    experiment_days = explode_target_days(experiments, schedule)
    return experiment_days.join(metrics, experiment_days.columns, "left").fillna(
        {"cases": 0}
    )
