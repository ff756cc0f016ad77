"""Nightly job that ingests one daily file, expires the oldest day and publishes the next day's blacklists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foreblock.operators.keys import ENTRY_KEYS
from foreblock.operators.ranking import build_blacklists
from foreblock.operators.records import sightings
from foreblock.operators.scoring import ewma_scores
from foreblock.operators.windows import collect_pair_ages
from foreblock.plans.experiments import DEFAULT_ALPHA, LIST_LENGTH
from foreblock.schedule import Schedule
from foreblock.sources.stores import SnapshotTable

_SIGHTINGS = "day_idx int, victim_id bigint, subnet string, log_date date"
_LISTS = "target_day int, victim_id bigint, subnet string, score double, rank int"


def refresh_lists(
    records: DataFrame,
    output_dir: str,
    day: int,
    window: int = 5,
    alpha: float = DEFAULT_ALPHA,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Ingest the ``records`` for file ``day``, then publish and return the next day's EWMA blacklists.

    The window's sightings are persisted between runs, so a normal run reads one file. The first run, or a run after
    missed days, also backfills the files missing from the window. Rerunning the latest day reprocesses its file.
    Running an earlier day is a no-op.
    """
    spark = records.sparkSession
    state_table = SnapshotTable(spark, f"{output_dir}/window-{window}", _SIGHTINGS)
    blacklist_table = SnapshotTable(spark, f"{output_dir}/lists", _LISTS)
    schedule = Schedule.for_target(day + 1, window)
    last_ingested_day = state_table.version()
    if last_ingested_day is None or last_ingested_day <= day:
        start_day = (
            schedule.first_day
            if last_ingested_day is None
            else min(max(schedule.first_day, last_ingested_day + 1), day)
        )
        retained_sightings = state_table.read().filter(
            col("day_idx").between(schedule.first_day, start_day - 1)
        )
        new_sightings = sightings(
            records.filter(col("day_idx").between(start_day, day))
        )
        state_table.publish(retained_sightings.unionByName(new_sightings), version=day)
        ratings = ewma_scores(collect_pair_ages(state_table.read(), schedule), [alpha])
        blacklist_table.publish(
            build_blacklists(ratings.select(*ENTRY_KEYS, "score"), k), version=day + 1
        )
    return blacklist_table.read()


def read_published_lists(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest complete blacklist snapshot. Safe to call while a new snapshot is being written."""
    return SnapshotTable(spark, f"{output_dir}/lists", _LISTS).read()
