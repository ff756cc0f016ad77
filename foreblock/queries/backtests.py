"""Backtest reports that measure how many next-day attacks the blacklists would have blocked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from foreblock.operators import comparisons, sharing, studies
from foreblock.operators.als import AlsParams, Objective
from foreblock.operators.collaborative import compare_models
from foreblock.operators.evaluation import ground_truth, match_attacks
from foreblock.operators.studies import WalkForwardBacktester
from foreblock.plans import backtests, recency_lists
from foreblock.plans.experiments import (
    DEFAULT_ALPHA,
    FIRST_TEST_DAY,
    LIST_LENGTH,
    SHORT_LIST_LENGTH,
)
from foreblock.queries import inputs
from foreblock.schedule import DEFAULT_SCHEDULE, Schedule
from foreblock.session import run_concurrently
from foreblock.sources.day_files import write_day_files
from foreblock.sources.tables import read_table


def ewma_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily hits of top-2000 EWMA blacklists from raw logs, for eight alpha values."""
    hits = backtests.backtest_ewma(
        spark, inputs.unpack_log_files(spark, data_dir), inputs.output_folder(spark)
    )
    return hits.drop("true_subnet_attacks")


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily hits of top-2000 linear blacklists from raw logs."""
    return backtests.backtest_linear(
        spark, inputs.unpack_log_files(spark, data_dir), inputs.output_folder(spark)
    )


def stored_list_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily hits against raw logs, using the stored rating files as blacklists."""
    dirs = (
        inputs.unpack_log_files(spark, data_dir),
        inputs.unpack_rating_files(spark, data_dir),
        inputs.output_folder(spark),
    )
    return backtests.backtest_stored_lists(spark, *dirs).drop("experiment")


def experiment_store_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish EWMA blacklists, linear blacklists and external ratings, then backtest all ten experiments in one run."""
    log_dir = inputs.unpack_log_files(spark, data_dir)
    store_dir = inputs.output_folder(spark)
    run_concurrently(
        spark,
        lambda: recency_lists.publish_ewma_lists(spark, log_dir, f"{store_dir}/ewma"),
        lambda: recency_lists.publish_linear_lists(
            spark, log_dir, f"{store_dir}/linear"
        ),
        lambda: write_day_files(
            read_table(spark, data_dir, "rating_lines"),
            f"{store_dir}/ex_outside",
            "target_day",
        ),
    )
    return backtests.backtest_list_store(
        spark, log_dir, store_dir, inputs.output_folder(spark)
    )


def export_hit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each delivered experiment's daily hits as a time series and read them back."""
    list_entries = read_table(spark, data_dir, "list_entries")
    return backtests.export_hit_series(
        inputs.records(spark, data_dir), list_entries, inputs.output_folder(spark)
    )


def blacklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attack that a delivered blacklist would have blocked, with the matching entry's score."""
    attacks = ground_truth(inputs.records(spark, data_dir), DEFAULT_SCHEDULE)
    hits = match_attacks(inputs.entries(spark, data_dir), attacks)
    return hits.select("experiment", *attacks.columns, "score")


def list_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision (share of entries hit) and recall (share of attacks blocked) per experiment and day."""
    list_entries = read_table(spark, data_dir, "list_entries")
    metrics = studies.backtest_delivered_lists(
        inputs.records(spark, data_dir), list_entries, DEFAULT_SCHEDULE
    )
    count_cols = ("true_attacks", "predictions", "used_entries", "hit_count")
    return metrics.select(
        "experiment", "target_day", *count_cols, "list_precision", "list_recall"
    )


def experiment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-victim hits between pairs of delivered experiments using a Wilcoxon signed-rank test."""
    return comparisons.signed_rank_tests(
        inputs.entries(spark, data_dir), inputs.truth(spark, data_dir)
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics (MRR, MAP and NDCG) for each delivered experiment and day."""
    experiments = (
        read_table(spark, data_dir, "list_entries").select("experiment").distinct()
    )
    entries = inputs.entries(spark, data_dir)
    truth = inputs.truth(spark, data_dir)
    return comparisons.ranking_quality(entries, truth, experiments, DEFAULT_SCHEDULE)


def same_day_sharing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linear blacklist misses whose subnet was reported earlier that day by at least 1, 3 or 10 other victims."""
    return sharing.backtest_same_day_sharing(
        inputs.records(spark, data_dir), DEFAULT_SCHEDULE, (1, 3, 10), LIST_LENGTH
    )


def victim_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of attacks on each victim that its linear blacklists would have blocked."""
    return WalkForwardBacktester(inputs.records(spark, data_dir)).victim_hit_rates(
        LIST_LENGTH
    )


def hits_by_list_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily hits of linear blacklists across seven list lengths."""
    lengths = (1, 5, 10, 50, 100, 500, 2000)
    return (
        WalkForwardBacktester(inputs.records(spark, data_dir))
        .hits_by_list_length(lengths)
        .drop("used_entries")
    )


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily hits of linear blacklists across lookback windows of one to seven days."""
    backtester = WalkForwardBacktester(
        inputs.records(spark, data_dir), Schedule(window=7)
    )
    return backtester.hits_by_window_length(LIST_LENGTH).drop("used_entries")


def alpha_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily hits of top-10 EWMA blacklists for alphas from 0.1 to 0.9. Alphas >= 0.5 rank identically."""
    alphas = [percent / 100 for percent in range(10, 100, 10)]
    hits = WalkForwardBacktester(inputs.records(spark, data_dir)).ewma_backtest(
        alphas, SHORT_LIST_LENGTH
    )
    return hits.select(
        rint(col("alpha") * 100).cast("int").alias("alpha_pct"),
        "target_day",
        "hit_count",
    )


def prefix_length_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule counts and hits when blocking /16 networks, /24 subnets or single hosts."""
    hits = studies.backtest_prefix_lengths(
        inputs.records(spark, data_dir), DEFAULT_SCHEDULE, (16, 24, 32), LIST_LENGTH
    )
    return hits.drop("used_entries")


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily hits of the local and global top-10 baselines, which any model should outperform."""
    return studies.backtest_baselines(
        inputs.records(spark, data_dir), DEFAULT_SCHEDULE, SHORT_LIST_LENGTH
    )


def miss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down top-10 linear blacklist misses by cause, to show whether longer or shared lists would help."""
    return WalkForwardBacktester(inputs.records(spark, data_dir)).miss_breakdown(
        SHORT_LIST_LENGTH
    )


def stale_list_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hits of linear blacklists that are up to six days stale."""
    return WalkForwardBacktester(inputs.records(spark, data_dir)).hits_by_delay(
        LIST_LENGTH, max_delay=6
    )


def tuned_alpha_per_victim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune alpha per victim on the training days and compare it with the default on the test days."""
    alphas = (0.1, 0.2, 0.3, 0.4, DEFAULT_ALPHA)
    backtester = WalkForwardBacktester(inputs.records(spark, data_dir))
    return backtester.tune_alpha_per_victim(
        alphas, DEFAULT_ALPHA, SHORT_LIST_LENGTH, FIRST_TEST_DAY
    )


def clock_guard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily hits of top-10 linear blacklists with and without implausible dates caused by clock skew."""
    return WalkForwardBacktester(inputs.records(spark, data_dir)).hits_by_date_policy(
        SHORT_LIST_LENGTH
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily hits of matrix factorization and recency models at 50 rules per victim."""
    backtester = WalkForwardBacktester(inputs.records(spark, data_dir))
    return compare_models(
        backtester, k=50, alpha=DEFAULT_ALPHA, params=AlsParams(Objective.WEIGHTED)
    )
