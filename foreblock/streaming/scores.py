"""Recency scores and blacklists, updated incrementally from the feed."""

from collections.abc import Callable
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    desc,
    inline,
    lit,
    size,
    sort_array,
)

from foreblock.functions.recency import ewma, linear_weight
from foreblock.operators.keys import (
    ENTRY_KEYS,
    LIST_KEYS,
    PAIR_KEYS,
    SIGHTING_KEYS,
    VICTIM,
)
from foreblock.operators.ranking import (
    collect_ranked_entries,
    top_k,
    blacklist_sort_order,
)
from foreblock.operators.records import sightings, union_all, clean_feed_records
from foreblock.operators.skew import broadcast_if_small
from foreblock.plans.experiments import DEFAULT_ALPHA, LIST_LENGTH
from foreblock.schedule import Schedule
from foreblock.session import run_concurrently
from foreblock.sources.stores import SnapshotTable, UpsertTable, merge_by_latest_version
from foreblock.sources.workspace import materialize
from foreblock.streaming.job import StreamJob, upsert_batch


class EwmaScores(StreamJob):
    """Maintains each pair's exponentially weighted score over its full history, as of the pair's latest date.

    The state is the set of dates per pair, so a late-arriving date adds its weight and duplicates have no effect.
    """

    _SCHEMA = "victim_id bigint, subnet string, last_date date, active_dates bigint, score double"

    def __init__(
        self, spark: SparkSession, output_dir: str, alpha: float = DEFAULT_ALPHA
    ):
        super().__init__(spark, output_dir)
        self._alpha = alpha
        merge_fn = merge_by_latest_version(
            PAIR_KEYS, "active_dates", "last_date", "score"
        )
        self._scores = UpsertTable(
            spark, f"{output_dir}/scores", self._SCHEMA, merge_fn
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        dates_desc = sort_array(collect_set("log_date"), asc=False)
        last_date = col("dates")[0]
        ages = F.transform("dates", lambda date: datediff(last_date, date))
        pairs_df = (
            clean_feed_records(feed_df)
            .groupBy(*PAIR_KEYS)
            .agg(dates_desc.alias("dates"))
        )
        return pairs_df.select(
            *PAIR_KEYS,
            last_date.alias("last_date"),
            size("dates").cast("bigint").alias("active_dates"),
            ewma(ages, self._alpha).alias("score"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(self._scores, batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._scores.read()


class LinearBlacklists(StreamJob):
    """After each batch, publishes linear-decay blacklists for the day following the latest daily file seen.

    The state holds the sightings in the current window, with one table per daily file. A batch upserts into the
    tables for its files and reranks only the affected victims. Scores decay only when the latest file or latest date
    advances, in which case all lists are replaced atomically.
    """

    _SIGHTINGS = "day_idx int, victim_id bigint, subnet string, log_date date"
    _ENTRY = "struct<rank: int, subnet: string, score: bigint>"
    _LISTS = f"victim_id bigint, batch bigint, target_day int, entries array<{_ENTRY}>"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        window: int = 5,
        k: int = LIST_LENGTH,
    ):
        super().__init__(spark, output_dir)
        self._window = window
        self._k = k
        self._files = [
            UpsertTable(
                spark, f"{output_dir}/window/file-{slot}", self._SIGHTINGS, sightings
            )
            for slot in range(window)
        ]
        self._newest_dates = SnapshotTable(
            spark, f"{output_dir}/newest-dates", "day_idx int, log_date date"
        )
        merge_fn = merge_by_latest_version([VICTIM], "batch", "target_day", "entries")
        self._lists = UpsertTable(spark, f"{output_dir}/lists", self._LISTS, merge_fn)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return (
            clean_feed_records(feed_df).select(*SIGHTING_KEYS).dropna(subset="day_idx")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(sightings(batch_df), "day_idx")
        old_dates = dict(self._newest_dates.read().collect())
        batch_dates = self._newest_date_per_file(incoming_df)
        if not batch_dates:
            return
        target_day = max(old_dates | batch_dates) + 1
        days = [
            day
            for day in Schedule.for_target(target_day, self._window).training_days
            if day in old_dates | batch_dates
        ]
        new_dates = {
            day: max(dates[day] for dates in (old_dates, batch_dates) if day in dates)
            for day in days
        }
        update_tasks = (
            partial(self._update_file, incoming_df, day, day in old_dates, batch_id)
            for day in new_dates.keys() & batch_dates
        )
        expired_slots = {day % self._window for day in old_dates} - {
            day % self._window for day in new_dates
        }
        run_concurrently(
            self.spark,
            *update_tasks,
            *(
                partial(self._files[slot].replace, incoming_df.limit(0))
                for slot in expired_slots
            ),
        )

        anchor = max(new_dates.values())
        rank_fn = partial(
            self._ranked, target_day=target_day, anchor=anchor, batch_id=batch_id
        )
        if old_dates and (max(old_dates) + 1, max(old_dates.values())) == (
            target_day,
            anchor,
        ):
            victims_df = broadcast_if_small(
                incoming_df.filter(col("day_idx").isin(days)).select(VICTIM).distinct()
            )
            self._lists.upsert(
                rank_fn(
                    self.read_window(
                        lambda df: df.join(victims_df, VICTIM, "left_semi")
                    )
                ),
                batch_id,
            )
        else:
            self._lists.replace(rank_fn(self.read_window()))
        # Publish the dates last, so that an interrupted batch takes the same steps when it is replayed.
        if new_dates != old_dates:
            dates = pa.table(
                {
                    "day_idx": pa.array(new_dates, pa.int32()),
                    "log_date": list(new_dates.values()),
                }
            )
            self._newest_dates.publish(
                self.spark.createDataFrame(dates).coalesce(1), batch_id
            )

    def read(self) -> DataFrame:
        return (
            self._lists.read()
            .select(*LIST_KEYS, inline("entries"))
            .select(*ENTRY_KEYS, "score", "rank")
        )

    def read_window(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the sightings in the current window, optionally filtered by ``filter_fn``."""
        return union_all(table.read(filter_fn) for table in self._files)

    def _newest_date_per_file(self, incoming_df: DataFrame) -> dict[int, date]:
        return dict(
            incoming_df.groupBy("day_idx")
            .agg(F.max("log_date"))
            .orderBy(desc("day_idx"))
            .take(self._window)
        )

    def _update_file(
        self, incoming_df: DataFrame, day: int, day_exists: bool, batch_id: int
    ) -> None:
        """Upsert an existing day's sightings. A new day overwrites the table of the day it evicts from the window."""
        table = self._files[day % self._window]
        day_df = incoming_df.filter(col("day_idx") == day)
        if day_exists:
            table.upsert(day_df, batch_id)
        else:
            table.replace(day_df)

    def _ranked(
        self, sightings_df: DataFrame, target_day: int, anchor: date, batch_id: int
    ) -> DataFrame:
        weight = linear_weight(datediff(lit(anchor), "log_date"), self._window)
        ratings_df = (
            sightings_df.select(*PAIR_KEYS, "log_date")
            .distinct()
            .groupBy(*PAIR_KEYS)
            .agg(F.sum(weight).alias("score"))
        )
        lists_df = collect_ranked_entries(
            top_k(ratings_df, [VICTIM], blacklist_sort_order("score"), self._k)
        )
        return lists_df.withColumns(
            {"batch": lit(batch_id).cast("bigint"), "target_day": lit(target_day)}
        )
