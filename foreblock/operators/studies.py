"""Walk-forward backtests: build each target day's blacklists from its training window and evaluate them on that day."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from foreblock.functions.addresses import extract_network_prefix
from foreblock.functions.sequences import explode_range, explode_values
from foreblock.operators.evaluation import (
    backtest,
    fill_grid,
    hit_counts,
    explode_target_days,
    build_run_grid,
    subnet_ground_truth,
    with_attack_volumes,
    with_attack_counts,
    with_hits,
)
from foreblock.operators.keys import ATTACK_KEYS, ENTRY_KEYS, LIST_KEYS, PAIR_KEYS
from foreblock.operators.offenders import (
    rank_global_worst_offenders,
    rank_local_worst_offenders,
)
from foreblock.operators.ranking import build_blacklists, build_sweep_entries
from foreblock.operators.records import (
    clean_entries,
    aggregate_sightings,
    deduplicate_attacks,
    union_with_labels,
    with_subnet,
)
from foreblock.operators.scoring import (
    ewma_scores,
    compute_linear_scores,
    compute_linear_scores_by_window,
    ratings_by_window,
)
from foreblock.operators.skew import estimate_partition_count, salted_join
from foreblock.operators.windows import collect_pair_ages, get_distinct_window_values
from foreblock.schedule import DEFAULT_SCHEDULE, Schedule
from foreblock.session import temporary_settings
from foreblock.sources.workspace import materialize


class WalkForwardBacktester:
    """Backtest the recency models on a single dataset.

    The records are read once, on initialization, and materialized as aggregated sightings. Training windows,
    anchor dates and ground truth are all derived from that much smaller table.
    """

    def __init__(self, records: DataFrame, schedule: Schedule = DEFAULT_SCHEDULE):
        self.spark = records.sparkSession
        self.schedule = schedule
        self.sightings = materialize(aggregate_sightings(deduplicate_attacks(records)))
        self.truth = subnet_ground_truth(self.sightings, schedule)

    def linear_lists(self, k: int | None) -> DataFrame:
        """Build the linear model's list entries. Backtests need no ranks, so only lists longer than ``k`` are sorted."""
        ratings = compute_linear_scores(self.sightings, self.schedule)
        return (
            ratings
            if k is None
            else build_sweep_entries(materialize(ratings), lambda df: df, k, by=[])
        )

    def test(self, blacklists: DataFrame) -> DataFrame:
        """Compute hit counts and attack volumes per target day for a single model's blacklists."""
        return backtest(
            blacklists, self.truth, build_run_grid(self.spark), self.schedule
        )

    def ewma_backtest(self, alphas: Sequence[float], k: int) -> DataFrame:
        """Compute the EWMA model's hit counts and attack volumes per ``alpha`` and target day."""
        runs = build_run_grid(self.spark, alpha=[float(alpha) for alpha in alphas])
        return with_attack_volumes(
            hit_counts(self._tested_ewma_lists(alphas, k), runs, self.schedule),
            self.truth,
        )

    def hits_by_list_length(self, lengths: Sequence[int]) -> DataFrame:
        """Count the linear model's hits per list length ``k``, ranking once and taking the top ``k`` for each."""
        entries = with_attack_counts(
            build_blacklists(
                compute_linear_scores(self.sightings, self.schedule), max(lengths)
            ),
            self.truth,
        )
        top_k_entries = entries.withColumn("k", explode_values(lengths)).filter(
            col("rank") <= col("k")
        )
        return hit_counts(
            top_k_entries, build_run_grid(self.spark, k=lengths), self.schedule
        )

    def hits_by_window_length(self, k: int) -> DataFrame:
        """Count the linear model's hits for each ``window_days`` from 1 to the schedule's window length."""
        pairs = materialize(
            with_attack_counts(
                compute_linear_scores_by_window(self.sightings, self.schedule),
                self.truth,
            )
        )
        runs = build_run_grid(
            self.spark, window_days=range(1, self.schedule.window + 1)
        )
        return hit_counts(
            build_sweep_entries(pairs, ratings_by_window, k, by=["window_days"]),
            runs,
            self.schedule,
        )

    def hits_by_delay(self, k: int, max_delay: int) -> DataFrame:
        """Count the attacks blocked when the linear model's lists are applied ``delay`` days after their target day."""
        forecast_day = col("made_for")
        evaluation_day = col("target_day")
        entries = self.linear_lists(k).select(
            evaluation_day.alias("made_for"), *PAIR_KEYS
        )
        # Join fan-out is bounded: each side has at most one row per pair and day.
        blocked = entries.join(self.truth, list(PAIR_KEYS)).filter(
            (evaluation_day - forecast_day).between(0, max_delay)
        )
        hits = blocked.groupBy("made_for", "target_day").agg(
            F.sum("attacks").alias("hit_count")
        )
        first_forecast_day = greatest(
            evaluation_day - max_delay, lit(self.schedule.first_target)
        )
        target_days = explode_target_days(build_run_grid(self.spark), self.schedule)
        grid = with_attack_volumes(target_days, self.truth).withColumn(
            "made_for", explode_range(first_forecast_day, evaluation_day)
        )
        return fill_grid(grid, hits).select(
            forecast_day.alias("target_day"),
            (evaluation_day - forecast_day).alias("delay"),
            "true_attacks",
            "hit_count",
        )

    def hits_by_date_policy(self, k: int) -> DataFrame:
        """Count the linear model's hits per ``policy``: all dates (``trusting``) or plausible dates (``guarded``).

        A single future date shifts the anchor date for every pair, and a very old date drags down its pair's score.
        The guarded policy drops dates later than their file's date or too old for any window. Both policies are
        evaluated against the same ground truth.
        """
        delay = datediff(self.schedule.file_date(col("day_idx")), "log_date")
        plausible_sightings = self.sightings.filter(
            delay.between(0, self.schedule.window - 1)
        )
        policies = {"trusting": self.sightings, "guarded": plausible_sightings}
        ratings = {
            policy: compute_linear_scores(sightings, self.schedule)
            for policy, sightings in policies.items()
        }
        entries = with_attack_counts(
            build_blacklists(union_with_labels("policy", ratings), k, by=["policy"]),
            self.truth,
        )
        return hit_counts(
            entries, build_run_grid(self.spark, policy=policies), self.schedule
        )

    def victim_hit_rates(self, k: int) -> DataFrame:
        """Compute the linear model's hit rate for each attacked victim across all target days."""
        outcomes = with_hits(self.truth, self.linear_lists(k))
        daily_totals = outcomes.groupBy(*LIST_KEYS).agg(
            F.sum("attacks").alias("attacks"), F.sum("hits").alias("hits")
        )
        return daily_totals.groupBy("victim_id").agg(
            F.sum("attacks").alias("attacks"),
            F.sum("hits").alias("hits"),
            (F.sum("hits") / F.sum("attacks")).alias("hit_rate"),
            count("*").alias("days_attacked"),
            count_if(col("hits") == 0).alias("days_unprotected"),
        )

    def miss_breakdown(self, k: int) -> DataFrame:
        """Count attacks per target day and ``outcome`` for the linear model with list length ``k``.

        Each attack gets the first matching outcome: ``hit`` (blocked), ``cut`` (ranked outside the top ``k``),
        ``new_victim`` (victim not in the window), ``seen_elsewhere`` (subnet in the window for other victims only)
        or ``new_subnet``.
        """

        def flag_window_values(flag_column: str, *columns: str) -> DataFrame:
            return get_distinct_window_values(
                self.sightings, columns, self.schedule
            ).withColumn(flag_column, lit(True))

        known_subnets = flag_window_values("known_subnet", "subnet")
        ground_truth = salted_join(
            self.truth,
            known_subnets,
            ["target_day", "subnet"],
            across=["victim_id"],
            how="left",
        )
        attacks = with_hits(ground_truth, self.linear_lists(k))
        # Pre-aggregate to avoid skew: the join on victims then has only a few rows per key.
        victim_totals = (
            attacks.join(
                flag_window_values("known_pair", "victim_id", "subnet"),
                list(ENTRY_KEYS),
                "left",
            )
            .groupBy(
                *LIST_KEYS,
                (col("hits") > 0).alias("listed"),
                "known_pair",
                "known_subnet",
            )
            .agg(F.sum("attacks").alias("attacks"))
            .join(
                flag_window_values("known_victim", "victim_id"), list(LIST_KEYS), "left"
            )
        )
        outcome = (
            when(col("listed"), "hit")
            .when(col("known_pair"), "cut")
            .when(col("known_victim").isNull(), "new_victim")
            .when(col("known_subnet"), "seen_elsewhere")
            .otherwise("new_subnet")
        )
        return victim_totals.groupBy("target_day", outcome.alias("outcome")).agg(
            F.sum("attacks").alias("attacks")
        )

    def tune_alpha_per_victim(
        self, alphas: Sequence[float], default_alpha: float, k: int, first_test_day: int
    ) -> DataFrame:
        """Select each victim's best ``alpha`` and compare its test hits with those of ``default_alpha``.

        Days before ``first_test_day`` are used for tuning and the rest for testing. Ties, including at zero hits,
        are broken by the largest alpha.
        """
        if default_alpha not in alphas:
            raise ValueError(
                f"the default alpha {default_alpha} must be one of {list(alphas)}"
            )
        is_test = col("target_day") >= first_test_day
        by_victim_alpha = self._tested_ewma_lists(alphas, k).groupBy(
            "victim_id", "alpha"
        )
        hits = by_victim_alpha.agg(
            F.sum(when(~is_test, col("attacks"))).alias("train_hits"),
            F.sum(when(is_test, col("attacks"))).alias("test_hits"),
        )
        grid = (
            self.sightings.select("victim_id")
            .distinct()
            .withColumn("alpha", explode_values(map(float, alphas)))
        )
        by_victim = fill_grid(grid, hits).groupBy("victim_id")
        best_alphas = by_victim.agg(
            F.max(struct("train_hits", "alpha", "test_hits")).alias("best"),
            F.max(when(col("alpha") == default_alpha, col("test_hits"))).alias(
                "default_hits"
            ),
        )
        return best_alphas.select(
            "victim_id",
            "best.alpha",
            "best.train_hits",
            "best.test_hits",
            "default_hits",
        )

    def _tested_ewma_lists(self, alphas: Sequence[float], k: int) -> DataFrame:
        pairs = materialize(
            with_attack_counts(
                collect_pair_ages(self.sightings, self.schedule), self.truth
            )
        )
        return build_sweep_entries(
            pairs, partial(ewma_scores, alphas=alphas), k, by=["alpha"]
        )


def backtest_prefix_lengths(
    records: DataFrame, schedule: Schedule, prefix_bits: Sequence[int], k: int
) -> DataFrame:
    """Count the linear model's hits for each network prefix length in ``prefix_bits``."""
    address = col("attacker_ip")
    prefixes = (
        struct(
            lit(bits).alias("prefix_bits"),
            extract_network_prefix(address, bits).alias("subnet"),
        )
        for bits in prefix_bits
    )
    attacks = deduplicate_attacks(records).select(
        *ATTACK_KEYS, inline(array(*prefixes))
    )
    group_keys = ["prefix_bits"]
    sightings = materialize(aggregate_sightings(attacks, group_keys))
    # The scores are already partitioned by pair. Co-partition the ground truth to avoid a shuffle in the join.
    ground_truth = subnet_ground_truth(
        sightings.repartition(estimate_partition_count(sightings), *PAIR_KEYS),
        schedule,
        group_keys,
    )
    with temporary_settings(
        records.sparkSession, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        pairs = materialize(
            with_attack_counts(
                compute_linear_scores(sightings, schedule, group_keys), ground_truth
            )
        )
    entries = build_sweep_entries(pairs, lambda df: df, k, group_keys)
    return hit_counts(
        entries, build_run_grid(records.sparkSession, prefix_bits=prefix_bits), schedule
    )


def backtest_baselines(records: DataFrame, schedule: Schedule, k: int) -> DataFrame:
    """Count hits per baseline ``model``: per-victim (``local``) and overall (``global``) worst-offender lists.

    The global list applies to every victim, so it is joined on target day and subnet instead of replicated per victim.
    """
    attacks = with_subnet(materialize(records.select(*ATTACK_KEYS).distinct()))
    sightings = materialize(aggregate_sightings(attacks))
    ground_truth = subnet_ground_truth(sightings, schedule)
    local_hits = ground_truth.join(
        rank_local_worst_offenders(attacks, schedule, k), list(ENTRY_KEYS), "left_semi"
    )
    # Safe to broadcast: at most k rows per target day.
    global_list = broadcast(
        rank_global_worst_offenders(sightings, schedule, k, ["victims"])
    )
    global_hits = ground_truth.join(global_list, ["target_day", "subnet"], "left_semi")
    blocked = union_with_labels("model", {"local": local_hits, "global": global_hits})
    counts = hit_counts(
        blocked,
        build_run_grid(records.sparkSession, model=["local", "global"]),
        schedule,
    )
    return with_attack_volumes(counts, ground_truth).select(
        "model", "target_day", "true_attacks", "hit_count"
    )


def backtest_delivered_lists(
    records: DataFrame, delivered_lists: DataFrame, schedule: Schedule
) -> DataFrame:
    """Compute hits, ``list_precision`` and ``list_recall`` per target day for each experiment in ``delivered_lists``.

    Precision is the fraction of entries that block at least one attack. Recall is the fraction of attacks blocked.
    """
    ground_truth = materialize(
        subnet_ground_truth(aggregate_sightings(deduplicate_attacks(records)), schedule)
    )
    hits = backtest(
        clean_entries(delivered_lists),
        ground_truth,
        delivered_lists.select("experiment").distinct(),
        schedule,
    )
    return hits.withColumns(
        {
            "list_precision": try_divide("used_entries", "predictions"),
            "list_recall": try_divide("hit_count", "true_attacks"),
        }
    )
