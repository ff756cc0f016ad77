"""Test windowing, scoring and hit counts on a log small enough to verify by hand."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from foreblock.operators import statistics
from foreblock.operators.evaluation import build_run_grid
from foreblock.operators.ranking import build_blacklists
from foreblock.operators.records import sightings, with_subnet
from foreblock.operators.scoring import (
    build_ewma_blacklists,
    ewma_scores,
    compute_linear_scores,
)
from foreblock.operators.studies import WalkForwardBacktester
from foreblock.operators.windows import collect_pair_ages
from foreblock.queries import inputs
from foreblock.schedule import Schedule
from tests.support import assert_same_table, rows

ONE_TARGET_DAY = Schedule(last_day=6)

# Synthetic (day, victim, attacker) rows covering duplicates, multi-host subnets, a tie, and a victim with no history.
LOG_ROWS = [
    (1, 1, "010.000.002.001"),
    (1, 2, "089.098.123.009"),
    (2, 1, "010.000.002.001"),
    (3, 1, "010.000.002.002"),
    (3, 2, "010.000.001.001"),
    (3, 2, "010.000.002.007"),
    (4, 1, "089.098.123.009"),
    (5, 1, "010.000.001.001"),
    (5, 1, "010.000.001.001"),
    (5, 1, "010.000.001.002"),
    (6, 1, "010.000.001.001"),
    (6, 1, "010.000.001.001"),
    (6, 1, "010.000.001.003"),
    (6, 1, "010.000.002.001"),
    (6, 2, "010.000.002.007"),
    (6, 3, "010.000.001.001"),
]


def records(spark, log_rows: list[tuple]):
    """Build a records DataFrame, deriving log_date from the file's day unless a fourth tuple element overrides it."""
    data = [
        (day, date(2023, 12, 31) + timedelta((*event_day, day)[0]), victim, ip)
        for day, victim, ip, *event_day in log_rows
    ]
    return with_subnet(
        spark.createDataFrame(
            data, "day_idx int, log_date date, victim_id bigint, attacker_ip string"
        )
    )


@pytest.fixture(scope="module")
def study(spark):
    return WalkForwardBacktester(records(spark, LOG_ROWS), ONE_TARGET_DAY)


def test_linear_ranking(study):
    blacklists = build_blacklists(
        compute_linear_scores(study.sightings, ONE_TARGET_DAY), None
    )
    assert rows(blacklists.select("victim_id", "rank", "subnet", "score")) == [
        (1, 1, "010.000.002", 6),
        (1, 2, "010.000.001", 5),
        (1, 3, "089.098.123", 4),
        (2, 1, "010.000.001", 3),
        (2, 2, "010.000.002", 3),
        (2, 3, "089.098.123", 1),
    ]


def test_ewma_scores(study):
    scores = rows(
        ewma_scores(collect_pair_ages(study.sightings, ONE_TARGET_DAY), [0.6]).select(
            "victim_id", "subnet", "score"
        )
    )
    assert [score for *_, score in scores] == pytest.approx(
        [0.6, 0.14976, 0.24, 0.096, 0.096, 0.01536]
    )


def test_each_host_in_blacklisted_subnet_counts_as_hit(study):
    assert rows(study.hits_by_list_length([1, 2, 3]).select("k", "hit_count")) == [
        (1, 1),
        (2, 4),
        (3, 4),
    ]
    assert [study.ewma_backtest([0.6], k).first().hit_count for k in (1, 2, 3)] == [
        2,
        3,
        4,
    ]


def test_backtest_reports_attack_and_prediction_counts(study):
    report = study.test(study.linear_lists(None)).first()
    assert (report.true_attacks, report.true_subnet_attacks, report.predictions) == (
        5,
        4,
        6,
    )


def test_matrix_stats_are_computed_after_top_k_truncation(spark, study):
    stats = [
        rows(
            statistics.matrix_stats(
                study.linear_lists(k), build_run_grid(spark), ONE_TARGET_DAY
            )
        )
        for k in (None, 1)
    ]
    assert stats == [[(6, 3, 2, 6, 6, 1.0)], [(6, 2, 2, 2, 4, 0.5)]]


def test_corpus_totals_sum_daily_distinct_counts(spark):
    assert rows(statistics.corpus_totals(records(spark, LOG_ROWS))) == [(13, 10, 9)]


@pytest.mark.parametrize(
    "log, scores",
    [
        pytest.param(
            [(4, 1, "a.1"), (5, 1, "a.2", 4), (5, 2, "a.1")],
            [4, 5],
            id="a date in two files counts once",
        ),
        pytest.param(
            [(3, 1, "a.1", -2), (5, 2, "a.1")],
            [-2, 5],
            id="a stale date counts against the subnet",
        ),
        pytest.param(
            [(4, 1, "a.1"), (6, 2, "a.1")],
            [5],
            id="an empty last file moves the anchor back",
        ),
        pytest.param(
            [(5, 1, "a.1"), (1, 2, "a.1", 7)],
            [3, 5],
            id="one future date ages every victim",
        ),
    ],
)
def test_linear_scores_when_log_date_differs_from_file_day(spark, log, scores):
    assert [
        row[-1]
        for row in rows(
            compute_linear_scores(sightings(records(spark, log)), ONE_TARGET_DAY)
        )
    ] == scores


def test_empty_window_yields_no_predictions_or_hits(spark):
    backtester = WalkForwardBacktester(records(spark, [(6, 1, "a.1")]), ONE_TARGET_DAY)
    assert rows(
        backtester.test(backtester.linear_lists(5)).select(
            "true_attacks", "predictions", "hit_count"
        )
    ) == [(1, 0, 0)]


def test_blacklists_ignore_duplicates_row_order_and_target_day_records(spark, odd_dir):
    schedule = Schedule(last_day=9)
    feed = inputs.records(spark, odd_dir)
    history_df = feed.filter(col("day_idx") < 9)
    variants = (feed, history_df.union(history_df).repartition(5))
    blacklists = (
        build_ewma_blacklists(
            collect_pair_ages(sightings(df), schedule), [0.1, 0.7], k=4
        )
        for df in variants
    )
    assert_same_table(*blacklists, tolerance=0)


@pytest.mark.parametrize("alphas", [[], [0.0], [1.5], [0.5, 0.5]])
def test_rejects_invalid_alphas(study, alphas):
    with pytest.raises(ValueError):
        study.ewma_backtest(alphas, 10)
