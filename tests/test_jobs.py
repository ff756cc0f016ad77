"""Test job output and rerun behavior end to end, through the CLI and the job entry points."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from foreblock import cli
from foreblock.operators.records import parse_log_lines, sightings
from foreblock.operators.scoring import compute_linear_scores
from foreblock.plans import ingestion, nightly, repairs
from foreblock.plans.histories import ListingHistory, PairHistory
from foreblock.queries import blacklists, inputs, models
from foreblock.queries.blacklists_sql import DAILY_BLACKLIST_REFRESH, REPUBLISH_LIST_DAY
from foreblock.queries.inputs_sql import (
    ATTACKS,
    EWMA_LISTS,
    RAW_RECORDS,
    TYPED_RECORDS,
    WINDOWS,
)
from foreblock.queries.logs_sql import MERGE_LOG_FEEDS
from foreblock.schedule import DEFAULT_SCHEDULE
from foreblock.sources.filesystem import Location
from foreblock.sources.tables import SCHEMAS, read_table, table_path
from tests.made_up import BASE_DATE, format_log_line
from tests.support import (
    SimulatedFailure,
    assert_same_table,
    rows,
    run_sql,
    sql_to_pandas,
    fail_on_nth_call,
    read_lines,
    write_lines,
)

# Synthetic (victim, attacker) pairs for three daily files. With a two-day window, day 3 is the only target day.
ATTACKS_BY_DAY = {
    1: [(10, "1.1.1.1"), (10, "2.2.2.2"), (9, "2.2.2.2")],
    2: [(10, "2.2.2.3"), (10, "3.3.3.3")],
    3: [
        (10, "2.2.2.4"),
        (10, "2.2.2.5"),
        (10, "1.1.1.1"),
        (9, "3.3.3.3"),
        (8, "3.3.3.3"),
    ],
}
SHORT_SCHEDULE_ARGS = "--last-day 3 --window 2"


@pytest.fixture
def log_dir(tmp_path) -> Path:
    for day, attacks in ATTACKS_BY_DAY.items():
        lines = [
            format_log_line(BASE_DATE + timedelta(day), *attack) for attack in attacks
        ]
        write_lines(tmp_path / "logs" / str(day), [*lines, "cut short"])
    return tmp_path / "logs"


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def run(spark):
    return lambda command: cli.main(command.split())


def names(directory: Path) -> list[str]:
    return sorted(path.name for path in directory.iterdir() if path.is_dir())


def data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_ewma_lists_are_sorted_and_overwrite_previous_output(run, log_dir, out):
    run(
        f"ewma-lists --logs {log_dir} --output {out} --last-day 3 --window 1 --alphas 0.5 0.9 --length 2"
    )
    run(
        f"ewma-lists --logs {log_dir} --output {out} {SHORT_SCHEDULE_ARGS} --alphas 0.5 --length 2"
    )
    experiment = "experiment=ex_ts_alp_0.50_2"
    assert [names(out / dataset) for dataset in names(out)] == [[experiment]] * 3
    assert names(out / "lists" / experiment) == ["target_day=3"]
    assert read_lines(out / "lists" / experiment / "target_day=3") == [
        "9,2.2.2,0.25",
        "10,2.2.2,0.75",
        "10,3.3.3,0.5",
    ]
    assert "alpha 0.50" in read_lines(out / "descriptions" / experiment)[0]
    assert read_lines(out / "matrix_stats" / experiment) == [
        "target_day,num_attackers,num_victims,num_ratings,matrix_size,density",
        "3,2,2,3,4,0.75",
    ]


def test_blacklist_output_feeds_downstream_jobs(run, log_dir, out):
    run(f"linear-lists --logs {log_dir} --output {out}/linear {SHORT_SCHEDULE_ARGS}")
    ratings_dir = out / "linear/lists/experiment=ex_ots_all"
    assert read_lines(ratings_dir / "target_day=3") == [
        "9,2.2.2,1",
        "10,2.2.2,3",
        "10,3.3.3,2",
        "10,1.1.1,1",
    ]
    run(
        f"ridge-als-lists --ratings {ratings_dir} --output {out}/als {SHORT_SCHEDULE_ARGS} --rank 2 --iterations 2"
    )
    assert [
        line.split(",")[0] for line in read_lines(out / "als/lists/target_day=3")
    ] == ["9"] * 3 + ["10"] * 3
    run(
        f"stored-backtest --logs {log_dir} --lists {out}/als/lists --output {out}/hits {SHORT_SCHEDULE_ARGS} --experiment als"
    )
    assert read_lines(out / "hits/hit_reports/experiment=als") == [
        "Hit-count for day 3: 4"
    ]


def test_backtests_write_one_line_per_target_day(run, log_dir, out):
    run(
        f"linear-backtest --logs {log_dir} --output {out} --last-day 11 --window 2 --length 1"
    )
    assert read_lines(out / "hit_series/experiment=ex_ots_1") == [
        "3\t2",
        *(f"{day}\t0" for day in range(4, 12)),
    ]
    run(
        f"ewma-backtest --logs {log_dir} --output {out} {SHORT_SCHEDULE_ARGS} --alphas 0.6 0.7"
    )
    assert names(out / "hit_reports") == [
        "experiment=ex_ts_alp_0.60_2000",
        "experiment=ex_ts_alp_0.70_2000",
    ]
    assert read_lines(out / "hit_reports/experiment=ex_ts_alp_0.70_2000") == [
        "Hit-count for day 3: 3"
    ]


@pytest.mark.parametrize(
    "command",
    [
        "ewma-lists",
        "linear-lists",
        "ewma-backtest",
        "linear-backtest",
        "stored-backtest --lists {logs}",
        "backtest-all --store {logs}/..",
        "whole-chain",
    ],
)
def test_strict_job_fails_on_malformed_line_before_writing(run, log_dir, out, command):
    # Deliberately malformed: the line has twelve tokens but a non-numeric victim ID.
    for day in (2, 3):
        write_lines(log_dir / str(day), [format_log_line("2024-02-26", "x", "4.4.4.4")])
    with pytest.raises(PySparkException, match="bad_victim"):
        run(
            f"{command.format(logs=log_dir)} --logs {log_dir} --output {out} {SHORT_SCHEDULE_ARGS} --strict"
        )
    assert not data_files(out)


def test_corpus_totals_for_day_range(run, log_dir, capsys):
    run(f"corpus-totals --logs {log_dir} --first-day 2 --last-day 3")
    assert "|6|4|5|" in capsys.readouterr().out.replace(" ", "")


def test_reingest_overwrites_only_requested_partitions(spark, run, log_dir, out):
    def count_by_day(table: str) -> list[tuple]:
        return rows(spark.read.parquet(str(out / table)).groupBy("day_idx").count())

    run(f"ingest --logs {log_dir} --output {out} --strict")
    first_day_files = data_files(out / "records/day_idx=1")
    write_lines(log_dir / "2", [format_log_line("2024-02-26", 1, "4.4.4.4")])
    write_lines(log_dir / "3", [format_log_line("2024-02-30", 1, "4.4.4.4")])
    with pytest.raises(PySparkException, match="bad_date"):
        run(f"ingest --logs {log_dir} --output {out} --first-day 2 --strict")
    assert count_by_day("records") == [(1, 3), (2, 2), (3, 5)]
    run(f"ingest --logs {log_dir} --output {out} --first-day 2")
    assert (count_by_day("records"), count_by_day("quarantine")) == (
        [(1, 3), (2, 1)],
        [(1, 1), (3, 1)],
    )
    assert data_files(out / "records/day_idx=1") == first_day_files


def test_untruncated_als_blacklists_block_all_reachable_attacks(spark, folder):
    ctes = f"WITH {RAW_RECORDS}, {WINDOWS}, {ATTACKS}"
    ratings, attacks = (
        sql_to_pandas(f"{ctes} FROM {name}", folder)
        for name in ("linear_lists", "attacks")
    )
    expected = []
    for day in DEFAULT_SCHEDULE.target_days:
        day_ratings = ratings[ratings.target_day == day]
        day_attacks = attacks[attacks.target_day == day]
        num_reachable = (
            day_attacks.victim_id.isin(day_ratings.victim_id)
            & day_attacks.subnet.isin(day_ratings.subnet)
        ).sum()
        num_entries = day_ratings.victim_id.nunique() * day_ratings.subnet.nunique()
        expected.append(
            (
                day,
                len(day_attacks),
                len(day_attacks.merge(day_ratings)),
                num_reachable,
                num_entries,
                num_reachable,
            )
        )
    assert rows(models.logs_to_als_backtest(spark, folder)) == expected


def test_nightly_refresh_recovers_from_interrupted_early_and_missed_runs(
    spark, run, odd_dir, out, monkeypatch
):
    records = inputs.records(spark, odd_dir)
    run(
        f"nightly-refresh --records {odd_dir}/attack_logs.parquet --output {out} --day 13"
    )
    nightly.refresh_lists(records.where(col("day_idx") > 13), str(out), day=16)
    last_batch = records.where(col("day_idx") == 17)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Location, "touch", fail_on_nth_call(Location.touch, 2))
        nightly.refresh_lists(last_batch, str(out), day=17)
    assert rows(
        nightly.read_published_lists(spark, str(out)).select("target_day").distinct()
    ) == [(17,)]
    nightly.refresh_lists(last_batch.where(col("victim_id") == 100), str(out), day=17)
    for day in (17, 17, 15):
        assert_same_table(
            nightly.refresh_lists(last_batch, str(out), day),
            run_sql(DAILY_BLACKLIST_REFRESH, odd_dir),
        )


def test_refresh_runs_daily_and_intermediate_days_match_full_recompute(
    spark, odd_dir, out, monkeypatch
):
    published = {}
    original_refresh = nightly.refresh_lists

    def refresh_spy(records, folder, day):
        published[day] = original_refresh(records, folder, day).toArrow()

    monkeypatch.setattr(nightly, "refresh_lists", refresh_spy)
    blacklists.daily_blacklist_refresh(spark, odd_dir)
    assert list(published) == list(range(1, 18))
    ctes = f"WITH {TYPED_RECORDS}, {WINDOWS}, alphas AS (SELECT 0.9::DOUBLE AS alpha), {EWMA_LISTS}"
    for day in (9, 12):
        expected = run_sql(
            f"{ctes} SELECT * EXCLUDE alpha FROM ewma_lists WHERE target_day = {day + 1}",
            odd_dir,
        )
        assert_same_table(published[day], expected)


def test_backfill_is_idempotent_and_matches_full_recompute(spark, run, odd_dir, out):
    records = inputs.records(spark, odd_dir)
    repairs.backfill_late_records(records, str(out))
    files_before = data_files(out)
    run(f"backfill --records {odd_dir}/attack_logs.parquet --output {out}")
    assert data_files(out) == files_before
    assert_same_table(
        repairs.ScoreStore(spark, str(out)).read(),
        compute_linear_scores(sightings(records), DEFAULT_SCHEDULE),
    )


def test_feed_merge_is_incremental_and_idempotent(spark, odd_dir, out):
    raw_feed = parse_log_lines(read_table(spark, odd_dir, "log_lines"))
    typed_feed = inputs.records(spark, odd_dir)
    for feeds in (
        {"typed": raw_feed},
        {"raw": raw_feed},
        {"typed": typed_feed},
        {"raw": raw_feed},
    ):
        merged = ingestion.merge_log_feeds(feeds, str(out))
    assert_same_table(merged, run_sql(MERGE_LOG_FEEDS, odd_dir))


def test_pair_history_applies_out_of_order_files_exactly_once(spark, run, odd_dir, out):
    records = inputs.records(spark, odd_dir)
    history = PairHistory(spark, str(out))
    history.apply_files(records, [3, 3])
    run(
        f"pair-history --records {odd_dir}/attack_logs.parquet --output {out} --last-day 3"
    )
    pairs = records.where(col("day_idx") <= 3).groupBy("victim_id", "subnet")
    agg_exprs = (
        F.min("log_date"),
        F.max("log_date"),
        count_distinct("day_idx"),
        F.max("day_idx"),
        count("*"),
    )
    assert rows(history.read()) == rows(pairs.agg(*agg_exprs))


def test_late_arriving_day_merges_listing_intervals(spark, out):
    entries = spark.createDataFrame(
        [("feed", day, 1, "a", None) for day in (6, 7, 7, 8)], SCHEMAS["list_entries"]
    )
    history = ListingHistory(spark, str(out))
    history.merge_days(entries.where(col("target_day") != 7), [6, 7, 8])
    assert rows(history.read()) == [
        ("feed", 1, "a", 6, 6, False),
        ("feed", 1, "a", 8, 8, True),
    ]
    history.merge_days(entries, [7, 8, 9])
    assert rows(history.read()) == [("feed", 1, "a", 6, 8, True)]


@pytest.mark.parametrize(
    "command, written",
    [
        ("merge-feed --records {attack_logs} --feed typed", "attacks"),
        ("export-hits --records {attack_logs} --entries {list_entries}", "hit_series"),
        ("listing-history --entries {list_entries} --last-day 7", "changes"),
        (
            "whole-chain --logs {logs} --last-day 3 --window 2 --objective ridge --iterations 1",
            "hit_series",
        ),
        ("stream-feed --job cardinalities --records {landing}/attack_logs", "counts"),
        (
            "stream-hits --records {landing}/attack_logs --entries {list_entries}",
            "counts",
        ),
        (
            "stream-factors --matrix {landing}/ratings --victims {victim_factors} --subnets {subnet_factors}",
            "lists",
        ),
        ("report --name daily_cardinalities --data {data}", "."),
    ],
)
def test_command_writes_its_output(
    run, odd_dir, log_dir, tmp_path, out, command, written
):
    table_paths = {name: table_path(odd_dir, name) for name in SCHEMAS}
    for name in ("attack_logs", "ratings"):
        (tmp_path / name).mkdir()
        shutil.copy(table_paths[name], tmp_path / name)
    run(
        command.format(logs=log_dir, landing=tmp_path, data=odd_dir, **table_paths)
        + f" --output {out}"
    )
    assert data_files(out / written)
