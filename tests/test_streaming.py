"""Test that streaming jobs process every row exactly once, even after a mid-batch failure."""

import re
from datetime import date, datetime
from functools import partial
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from foreblock import cli
from foreblock.operators.factor_search import top_subnets
from foreblock.queries import inputs, live, live_sql
from foreblock.sources.tables import SCHEMAS, read_table
from foreblock.sources.workspace import get_shared_dir
from foreblock.streaming.counters import DailyCardinalities, HitCounts, ScanAlerts
from foreblock.streaming.factors import FactorUpdates
from foreblock.streaming.feeds import read_parquet_stream
from foreblock.streaming.ingest import DailyPresence, LogIngestion
from foreblock.streaming.scores import EwmaScores, LinearBlacklists
from foreblock.streaming.sessions import AttackSessions
from tests import brute_force, made_up
from tests.support import (
    SimulatedFailure,
    assert_ranked,
    assert_same_table,
    to_pandas,
    rows,
    run_sql,
    task_totals,
    write_lines,
)

JOBS = {
    DailyPresence: live_sql.STREAM_DAILY_PRESENCE,
    DailyCardinalities: live_sql.STREAM_DAILY_CARDINALITIES,
    HitCounts: live_sql.STREAM_HIT_COUNTS,
    LinearBlacklists: live_sql.STREAM_LINEAR_BLACKLISTS,
    EwmaScores: live_sql.STREAM_EWMA_SCORES,
    ScanAlerts: live_sql.STREAM_SCAN_ALERTS,
    AttackSessions: live_sql.STREAM_ATTACK_SESSIONS,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to the landing directory as one file and returns a stream over that directory."""

    def append_file(table_name: str, new_rows: list[tuple]):
        landing_dir = str(tmp_path / "landing")
        spark.createDataFrame(new_rows, SCHEMAS[table_name]).repartition(
            1
        ).write.parquet(landing_dir, mode="append")
        return read_parquet_stream(spark, landing_dir, SCHEMAS[table_name])

    return append_file


@pytest.mark.parametrize("job_type", JOBS)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, job_type
):
    extra_args = (
        [read_table(spark, odd_dir, "list_entries")] if job_type is HitCounts else []
    )
    create_job = partial(job_type, spark, str(tmp_path), *extra_args)
    stream_df = inputs.stream_table(spark, odd_dir)
    written_batch_ids = []
    original_write_batch = job_type.write_batch

    def write_and_fail_once(job, batch_df, batch_id):
        original_write_batch(job, batch_df, batch_id)
        written_batch_ids.append(batch_id)
        if written_batch_ids == [0, 1]:
            raise SimulatedFailure

    monkeypatch.setattr(job_type, "write_batch", write_and_fail_once)
    with pytest.raises(StreamingQueryException):
        create_job().run(stream_df)
    assert_same_table(create_job().run(stream_df), run_sql(JOBS[job_type], odd_dir))
    assert written_batch_ids == [0, 1, 1, 2]


def test_deduplicates_keys_across_batches_with_same_timestamp(
    spark, tmp_path, deliver, monkeypatch
):
    job = DailyPresence(spark, f"{tmp_path}/out")
    log_date = date(2024, 3, 10)
    job.run(deliver("attack_logs", [(15, log_date, 1, "a.1", None)]), partitions=2)
    stream_df = deliver(
        "attack_logs", [(15, log_date, 1, "a.2", None), (15, log_date, 2, "a.1", None)]
    )

    def fail_batch(*_):
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "apply_batch", fail_batch)
        job.run(stream_df)

    # The second batch is in the offset log but uncommitted. Give it the first batch's timestamp to simulate a clock rollback.
    first_offset_file, second_offset_file = (
        tmp_path / "out/checkpoint/offsets" / batch_id for batch_id in "01"
    )
    timestamp_pattern = re.compile(r'"batchTimestampMs":\d+')
    second_offset_file.write_text(
        timestamp_pattern.sub(
            timestamp_pattern.search(first_offset_file.read_text())[0],
            second_offset_file.read_text(),
        )
    )
    second_offset_file.with_name(".1.crc").unlink()
    assert rows(job.run(stream_df)) == [(1, "a", log_date), (2, "a", log_date)]


def test_ingestion_loads_new_files_without_reprocessing_old_ones(spark, tmp_path):
    # Synthetic log lines, one of them deliberately malformed.
    valid_line = made_up.format_log_line("2024-02-25", 1, "1.2.3.4")
    command = f"stream-ingest --logs {tmp_path}/logs --output {tmp_path}/out --files-per-batch 1".split()
    write_lines(tmp_path / "logs/1/morning.log", [valid_line, valid_line, "cut short"])
    cli.main(command)
    for name in ("1/evening.log", "2", "notes.txt"):
        write_lines(tmp_path / "logs" / name, [valid_line])
    cli.main(command)
    job = LogIngestion(spark, f"{tmp_path}/out")
    assert rows(job.read().groupBy("day_idx").count()) == [(1, 3), (2, 1)]
    assert rows(job.read_quarantine()) == [(1, "cut short", "token_count")]


def test_late_event_merges_two_sessions(spark, tmp_path, deliver):
    make_timestamp = partial(datetime, 2024, 3, 10)

    def process_events(*events: tuple[str, datetime]) -> list[tuple]:
        stream_df = deliver(
            "attack_logs", [(15, date(2024, 3, 10), 1, *event) for event in events]
        )
        return [
            row[2:]
            for row in rows(AttackSessions(spark, f"{tmp_path}/out").run(stream_df))
        ]

    assert (
        len(
            process_events(
                ("a.1", make_timestamp(1, 45)),
                ("a.2", make_timestamp(2, 45)),
                ("a.1", make_timestamp(3, 15, 1)),
            )
        )
        == 3
    )
    assert process_events(("a.1", make_timestamp(2, 15))) == [
        (make_timestamp(1, 45), make_timestamp(2, 45), 3, 2),
        (make_timestamp(3, 15, 1), make_timestamp(3, 15, 1), 1, 1),
    ]


def test_blacklist_sliding_window_evicts_expired_days(spark, tmp_path, deliver):
    job = LinearBlacklists(spark, f"{tmp_path}/out", window=2)

    def process_attacks(*attacks: tuple[int, int]) -> list[tuple]:
        records = [
            (day, date(2024, 1, day), victim_id, "a.1", None)
            for day, victim_id in attacks
        ]
        return rows(job.run(deliver("attack_logs", records)))

    assert process_attacks((1, 10), (2, 20)) == [(3, 10, "a", 1, 1), (3, 20, "a", 2, 1)]
    assert process_attacks((3, 30), (1, 40)) == [(4, 20, "a", 1, 1), (4, 30, "a", 2, 1)]
    assert rows(job.read_window().select("day_idx")) == [(2,), (3,)]


def count_scratch_dirs(spark) -> int:
    root = Path(urlparse(get_shared_dir(spark)).path)
    return sum(
        len(list(directory.iterdir())) if directory.name.startswith("batch") else 1
        for directory in root.glob("fore*/*")
    )


def test_batch_writes_only_affected_days_and_victims(spark, tmp_path):
    job = LinearBlacklists(spark, str(tmp_path), window=3)
    batch_ids = count()

    def process_attacks(*attacks: tuple[int, int, int, str]) -> list[tuple]:
        sightings = [
            (day_idx, victim_id, subnet, date(2024, 1, day))
            for day_idx, day, victim_id, subnet in attacks
        ]
        job.write_batch(
            spark.createDataFrame(sightings, job.read_window().schema), next(batch_ids)
        )
        return rows(job.read())

    process_attacks((1, 1, 10, "a"), (2, 2, 20, "a"), (3, 3, 30, "a"))
    initial_files = set(tmp_path.rglob("part-*"))
    expected = [
        (4, 10, "a", 1, 1),
        (4, 20, "a", 2, 2),
        (4, 20, "b", 3, 1),
        (4, 30, "a", 3, 1),
    ]
    assert process_attacks((2, 3, 20, "b")) == expected
    changed_dirs = {
        path.relative_to(tmp_path).parent
        for path in set(tmp_path.rglob("part-*")) ^ initial_files
    }
    assert changed_dirs == {
        Path("window/file-2/changes/slot-0"),
        Path("lists/changes/slot-0"),
        Path("newest-dates/slot-1"),
    }
    assert rows(
        spark.read.parquet(f"{tmp_path}/lists/changes/slot-0").select("victim_id")
    ) == [(20,)]
    assert [entry[3] for entry in process_attacks((3, 4, 30, "a"))] == [0, 1, 2, 5]
    assert process_attacks((9, 9, 40, "a")) == [(10, 40, "a", 3, 1)]
    assert job.read_window().count() == 1


def test_scratch_space_does_not_grow_across_batches(spark, tmp_path):
    list_entries_df = spark.createDataFrame(
        [("feed", day, 1, "a", None) for day in (6, 7)], SCHEMAS["list_entries"]
    )
    job = HitCounts(spark, str(tmp_path), list_entries_df)
    scratch_dir_counts = []
    batch_df = spark.sql(
        "SELECT 6 AS target_day, 1L AS victim_id, 'a' AS subnet, 'hit_count' AS kind, true AS is_new"
    )
    for batch_id in range(20):
        job.write_batch(batch_df, batch_id)
        scratch_dir_counts.append(count_scratch_dirs(spark))
    assert scratch_dir_counts == scratch_dir_counts[:1] * 20
    assert rows(job.read()) == [("feed", 6, 1, 20, 0)]


def test_incremental_updates_match_full_recompute_and_write_fewer_blacklists(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    victims_df = spark.createDataFrame(
        list(enumerate(rng.normal(size=(60, 2)).tolist())), SCHEMAS["victim_factors"]
    )
    subnets_df = victims_df.selectExpr(
        "string(victim_id) AS subnet", "reverse(features) AS features"
    )
    job = FactorUpdates(spark, str(tmp_path), victims_df, subnets_df, rank=2, k=3)
    scratch_dir_counts = []
    written_counts = []
    blacklisted_subnet = rows(top_subnets(victims_df, subnets_df, 1).select("subnet"))[
        0
    ][0]
    for batch_id, (subnet, score) in enumerate(
        [("1", 1.0), ("new", 9.0), (blacklisted_subnet, 0.0), ("2", -9.0)]
    ):
        job.write_batch(
            spark.createDataFrame([(6, batch_id, subnet, score)], SCHEMAS["ratings"]),
            batch_id,
        )
        recomputed_df = top_subnets(
            job.read_vectors("victim_id"), job.read_vectors("subnet"), 3
        )
        assert_same_table(job.read(), recomputed_df.select(job.read().columns))
        scratch_dir_counts.append(count_scratch_dirs(spark))
        written_counts.append(
            spark.read.parquet(f"{tmp_path}/lists/changes/slot-{batch_id}").count()
        )
    assert len(set(scratch_dir_counts)) == 1
    assert written_counts[0] == 60 and all(
        1 < num_blacklists < 45 for num_blacklists in written_counts[1:]
    )


def test_each_batch_refits_affected_entities(spark, tmp_path, deliver):
    victim_vectors, subnet_vectors = {1: [1.0, 0.0], 2: [0.5, -1.0], 9: [0.0, 2.0]}, {
        "a": [1.0, 1.0],
        "idle": [-1.0, 3.0],
    }
    initial_factors = (
        spark.createDataFrame(list(vectors.items()), SCHEMAS[table_name])
        for vectors, table_name in (
            (victim_vectors, "victim_factors"),
            (subnet_vectors, "subnet_factors"),
        )
    )
    job = FactorUpdates(spark, f"{tmp_path}/out", *initial_factors, rank=2, k=2)
    latest_ratings = {}

    def refit(key_index: int, entity_id: object, fixed_vectors: dict) -> np.ndarray:
        entity_ratings = {
            pair[1 - key_index]: score
            for pair, (_, score) in latest_ratings.items()
            if pair[key_index] == entity_id
        }
        return brute_force.ridge(
            np.array([fixed_vectors.get(key, [0.1, 0.1]) for key in entity_ratings]),
            np.array([*entity_ratings.values()]),
            1.0,
        )

    first_batch = [
        (7, 1, "a", 4.0),
        (7, 1, "a", 5.0),
        (6, 2, "a", 9.0),
        (6, 3, "", -2.0),
    ]
    for batch in (first_batch, [(6, 1, "a", 15.0), (8, 2, "a", 1.0), (8, 2, "b", 0.0)]):
        blacklists_df = job.run(deliver("ratings", batch))
        for day, victim_id, subnet, score in batch:
            latest_ratings[victim_id, subnet] = max(
                latest_ratings.get((victim_id, subnet), (day, score)), (day, score)
            )
        subnet_vectors |= {
            subnet: refit(1, subnet, victim_vectors) for _, _, subnet, _ in batch
        }
        victim_vectors |= {
            victim_id: refit(0, victim_id, subnet_vectors)
            for _, victim_id, _, _ in batch
        }
    expected = {
        (victim_id, subnet): score
        for victim_id, vector in victim_vectors.items()
        for subnet, score in brute_force.top_subnets(vector, subnet_vectors, 2, 9)
    }
    assert {
        (victim_id, subnet): score
        for victim_id, subnet, score, _ in rows(blacklists_df)
    } == pytest.approx(expected)


def test_online_updates_blacklist_more_observed_attackers_than_saved_model(
    spark, odd_dir
):
    blacklists_pdf = to_pandas(live.stream_factor_updates(spark, odd_dir))
    assert_ranked(blacklists_pdf, ["victim_id"])
    saved_factors = [
        brute_force.load_vectors(odd_dir, table_name)
        for table_name in ("victim_factors", "subnet_factors")
    ]
    baseline_blacklists = {
        victim_id: brute_force.top_subnets(vector, saved_factors[1], 10, 9)
        for victim_id, vector in saved_factors[0].items()
    }
    baseline_pairs = {
        (victim_id, subnet)
        for victim_id, entries in baseline_blacklists.items()
        for subnet, _ in entries
    }
    updated_pairs = {
        pair
        for pair in zip(blacklists_pdf.victim_id, blacklists_pdf.subnet)
        if pair[0] in saved_factors[0]
    }
    ratings = brute_force.load_rating_matrix(odd_dir)
    rated_pairs = set(zip(ratings.victim_id, ratings.subnet))
    assert len(updated_pairs & rated_pairs) > len(baseline_pairs & rated_pairs)


def test_reading_stored_sessions_shuffles_each_row_once(spark, tmp_path):
    seen_at_expr = (
        "timestamp_ntz'2024-03-01' + make_dt_interval(0, id DIV 100) AS seen_at"
    )
    batch_df = spark.range(1000).selectExpr(
        "id % 100 AS victim_id",
        "'1.2' AS subnet",
        "'1.2.3' AS attacker_ip",
        seen_at_expr,
    )
    job = AttackSessions(spark, str(tmp_path))
    job.apply_batch(batch_df, 0)
    with task_totals(spark) as metrics:
        assert [session[-2:] for session in rows(job.read())] == [(1, 1)] * 1000
    assert metrics["rows"] == 1000
