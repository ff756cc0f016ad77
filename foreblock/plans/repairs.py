"""Repair and backfill jobs that partially update stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foreblock.operators.keys import ENTRY_KEYS
from foreblock.operators.lists import get_latest_deliveries
from foreblock.operators.ranking import build_blacklists
from foreblock.operators.records import sightings
from foreblock.operators.scoring import compute_linear_scores
from foreblock.schedule import DEFAULT_SCHEDULE, Schedule
from foreblock.sources.list_files import read_list_sets, store_list_sets
from foreblock.sources.stores import UpsertTable, merge_by_latest_version
from foreblock.sources.workspace import materialize


def republish_latest_day(spark: SparkSession, store_dir: str, k: int) -> DataFrame:
    """Overwrite each experiment's latest day with its top ``k`` entries per victim, and return the full store.

    Files for other days are left unchanged.
    """
    latest_deliveries = get_latest_deliveries(read_list_sets(spark, store_dir))
    store_list_sets(
        materialize(build_blacklists(latest_deliveries, k, by=["experiment"])),
        store_dir,
    )
    return read_list_sets(spark, store_dir)


class ScoreStore:
    """A ratings table that is updated incrementally by upserting only changed scores."""

    _SCHEMA = (
        "target_day int, victim_id bigint, subnet string, score bigint, revision int"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark,
            path,
            self._SCHEMA,
            merge_by_latest_version(ENTRY_KEYS, "revision", "score"),
        )

    def is_new(self) -> bool:
        return self._table.count_applied() == 0

    def upsert(self, ratings: DataFrame) -> None:
        revision = self._table.count_applied()
        self._table.upsert(
            ratings.withColumn("revision", lit(revision)), change_id=revision
        )

    def repair(self, ratings: DataFrame) -> DataFrame:
        """Upsert new or changed ratings and return them with ``old_score`` (null for new rows) and ``new_score``."""
        joined = ratings.withColumnRenamed("score", "new_score").join(
            self.read(), list(ENTRY_KEYS), "left"
        )
        mismatched = joined.filter(~col("score").eqNullSafe(col("new_score")))
        changes = materialize(
            mismatched.select(*ENTRY_KEYS, col("score").alias("old_score"), "new_score")
        )
        if not changes.isEmpty():
            self.upsert(changes.select(*ENTRY_KEYS, col("new_score").alias("score")))
        return changes

    def read(self) -> DataFrame:
        return self._table.read().drop("revision")


def backfill_late_records(
    records: DataFrame, store_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Update stored linear scores from all records, including late-arriving ones, and return the changes.

    A new store is first initialized with scores that exclude late-arriving records.
    """
    all_sightings = materialize(sightings(records))
    store = ScoreStore(records.sparkSession, store_dir)
    if store.is_new():
        store.upsert(
            compute_linear_scores(all_sightings.filter(~schedule.is_late()), schedule)
        )
    return store.repair(compute_linear_scores(all_sightings, schedule))
