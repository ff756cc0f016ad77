"""Test that blacklists with duplicate entries are backtested in one shuffle, regardless of the number of experiments."""

from foreblock.operators.evaluation import backtest, build_run_grid
from foreblock.operators.records import parse_rating_lines
from foreblock.schedule import Schedule
from foreblock.session import temporary_settings
from tests.support import assert_same_table, rows, task_totals


def test_backtest_deduplicates_entries_of_many_experiments_in_one_shuffle(spark):
    schedule = Schedule(last_day=8)
    runs = build_run_grid(spark, experiment=map(str, range(70)))
    entry_exprs = (
        "int(6 + id % 2) AS target_day",
        "id % 7 AS victim_id",
        "string(pmod(hash(id), 20)) AS subnet",
    )
    blacklists = spark.range(20_000).selectExpr(
        "string(id % 69) AS experiment", *entry_exprs
    )
    attack_exprs = (
        "int(6 + id % 3) AS target_day",
        "id % 8 AS victim_id",
        "string(id div 8) AS subnet",
    )
    truth = spark.range(200).selectExpr(
        *attack_exprs, "1 + id % 5 AS attacks", "1L AS dates"
    )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), task_totals(spark) as metrics:
        actual = backtest(blacklists, truth, runs, schedule, repeats=True).toArrow()
    assert_same_table(actual, backtest(blacklists.distinct(), truth, runs, schedule))
    assert metrics["rows"] < 1.1 * blacklists.count()


def test_overflowing_scores_are_skipped_when_score_column_is_pruned(spark):
    # Synthetic lines with scores at the limits of the double range.
    valid = ["1", "9.5E-4", "1e308", "9" * 308, "9" * 400 + "e-200", "1e-99999"]
    invalid = ["1e309", "9" * 309, "9" * 400 + "e-2", "NaN", "1e-", "1,2"]
    lines = [(6, f"{victim},a,{score}") for victim, score in enumerate(valid + invalid)]
    ratings = parse_rating_lines(
        spark.createDataFrame(lines, "target_day int, line string")
    )
    assert rows(ratings.select("victim_id")) == [
        (victim,) for victim in range(len(valid))
    ]
    assert rows(ratings.select("victim_id", "score")) == list(
        enumerate(map(float, valid))
    )
