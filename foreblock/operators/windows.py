"""Sliding training windows over the daily files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_get,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from foreblock.functions.sequences import explode_range, explode_if
from foreblock.operators.keys import ENTRY_KEYS, PAIR_KEYS
from foreblock.operators.ranking import window_by_keys
from foreblock.operators.skew import estimate_partition_count
from foreblock.schedule import Schedule


def explode_training_windows(df: DataFrame, schedule: Schedule) -> DataFrame:
    """Explode each row into one row per ``target_day`` whose training window includes its ``day_idx``."""
    return _explode_target_days(
        _filter_training_days(df, schedule), schedule, col("day_idx") + schedule.window
    )


def deduplicate_in_windows(
    df: DataFrame, columns: Sequence[str], schedule: Schedule, together: Sequence[str]
) -> DataFrame:
    """Like :func:`explode_training_windows`, but keep only the latest row per window and value of ``columns``.

    ``df`` must be unique on ``day_idx`` and ``columns``. Each row is exploded only up to the next ``day_idx`` with
    the same value, so no separate deduplication pass is needed. The shuffle happens before the explode, and the
    result stays partitioned by ``together``, a subset of ``columns``.
    """
    repartitioned = _filter_training_days(df, schedule).repartition(
        estimate_partition_count(df), *together
    )
    next_file = lead("day_idx").over(window_by_keys(columns).orderBy("day_idx"))
    last_target = least(col("day_idx") + schedule.window, col("next_file"))
    return _explode_target_days(
        repartitioned.withColumn("next_file", next_file), schedule, last_target
    ).drop("next_file")


def get_window_dates(
    sightings: DataFrame, schedule: Schedule, by: Sequence[str] = ()
) -> DataFrame:
    """Return each pair's distinct dates per window, partitioned so that grouping by day and pair needs no shuffle.

    A pair has at most one sighting per file and date, so there are no hot keys.
    """
    return deduplicate_in_windows(
        sightings, [*PAIR_KEYS, *by, "log_date"], schedule, together=PAIR_KEYS
    )


def compute_window_presence(
    sightings: DataFrame, schedule: Schedule, by: Sequence[str] = ()
) -> DataFrame:
    """Return each pair's distinct dates per window, with their ``age`` in days before the anchor date.

    The anchor is the window's latest date across all victims. A date in several files of a window counts once.
    """
    window_dates = _with_anchor_date(
        get_window_dates(sightings, schedule, by), sightings, schedule
    )
    return window_dates.select(
        *by, *ENTRY_KEYS, "log_date", datediff("anchor_date", "log_date").alias("age")
    )


def collect_pair_ages(sightings: DataFrame, schedule: Schedule) -> DataFrame:
    """Like :func:`compute_window_presence`, but return one row per target day and pair, with ascending ``ages``.

    ``collect_list`` is the expensive step, so each pair's history is collected once and then filtered per window.
    """
    target_day = col("target_day")
    history_desc = sort_array(collect_list(struct("log_date", "day_idx")), asc=False)
    by_pair = (
        _filter_training_days(sightings, schedule)
        .repartition(estimate_partition_count(sightings), *PAIR_KEYS)
        .groupBy(*PAIR_KEYS)
    )
    histories = by_pair.agg(
        history_desc.alias("history"),
        F.min("day_idx").alias("day_idx"),
        F.max("day_idx").alias("last_file"),
    )
    windows = _with_anchor_date(
        _explode_target_days(histories, schedule, col("last_file") + schedule.window),
        sightings,
        schedule,
    )
    window_history = F.filter(
        "history",
        lambda sighting: sighting["day_idx"].between(
            target_day - schedule.window, target_day - 1
        ),
    )
    ages = array_distinct(
        transform(
            window_history,
            lambda sighting: datediff("anchor_date", sighting["log_date"]),
        )
    )
    return windows.withColumn("ages", ages).select(
        *ENTRY_KEYS, explode_if(size("ages") > 0, "ages")
    )


def active_dates(sightings: DataFrame, schedule: Schedule) -> DataFrame:
    """Count each pair's distinct ``dates`` in each target day's training window."""
    return (
        get_window_dates(sightings, schedule)
        .groupBy(*ENTRY_KEYS)
        .agg(count("*").alias("dates"))
    )


def compute_window_anchors(records: DataFrame, schedule: Schedule) -> DataFrame:
    """Return each window's latest date, its offset from the last file's date, and how many victims reported it."""
    reports = explode_training_windows(
        records.select("day_idx", "log_date", "victim_id").distinct(), schedule
    )
    victim_counts = reports.groupBy("target_day", "log_date").agg(
        count_distinct("victim_id").alias("victims")
    )
    anchor_date = F.max("log_date")
    return victim_counts.groupBy("target_day").agg(
        anchor_date.alias("anchor_date"),
        datediff(anchor_date, schedule.file_date(col("target_day") - 1)).alias(
            "shift_days"
        ),
        max_by("victims", "log_date").alias("anchor_victims"),
    )


def get_distinct_window_values(
    df: DataFrame, columns: Sequence[str], schedule: Schedule
) -> DataFrame:
    """Return the distinct values of ``columns`` in each target day's training window."""
    daily_values = df.select("day_idx", *columns).distinct()
    return deduplicate_in_windows(
        daily_values, columns, schedule, together=columns
    ).select("target_day", *columns)


def build_attack_histories(records: DataFrame, schedule: Schedule) -> DataFrame:
    """Build one labeled example per target day and pair in its training window.

    ``history`` is a bitmask with bit d set if the pair appears in the file d days before the target day; read it
    with :func:`seen_days_back`. ``attacked`` is true if the pair appears in the target day's file.
    """
    if schedule.window > 62:
        raise ValueError(
            f"a history holds at most 62 days, got a window of {schedule.window}"
        )
    day = col("day_idx")
    daily_pairs = (
        records.filter(day.between(schedule.first_day, schedule.last_day))
        .select("day_idx", *PAIR_KEYS)
        .distinct()
    )
    pair_window = window_by_keys(PAIR_KEYS).orderBy("day_idx")
    # Compute the bitmask as of each file once, and reuse it for all target days up to the pair's next file.
    gaps = (
        day - lag("day_idx", offset).over(pair_window)
        for offset in range(1, schedule.window)
    )
    history_mask = sum(
        (when(gap < schedule.window, _bitmask(gap)).otherwise(0) for gap in gaps),
        lit(1).cast("bigint"),
    )
    daily_histories = daily_pairs.withColumns(
        {"as_of_file": history_mask, "next_file": lead("day_idx").over(pair_window)}
    )
    examples = _explode_target_days(
        daily_histories, schedule, least(day + schedule.window, col("next_file"))
    )
    history = call_function("shiftleft", col("as_of_file"), col("target_day") - day)
    return examples.select(
        *ENTRY_KEYS,
        history.bitwiseAND(2 ** (schedule.window + 1) - 1).alias("history"),
        col("target_day").eqNullSafe(col("next_file")).alias("attacked"),
    )


def seen_days_back(days_back: int) -> Column:
    """Return 1 if the pair appears in the file ``days_back`` days before the target day, otherwise 0."""
    return bit_get("history", lit(days_back)).cast("int")


def _filter_training_days(df: DataFrame, schedule: Schedule) -> DataFrame:
    return df.filter(col("day_idx").between(schedule.first_day, schedule.last_day - 1))


def _with_anchor_date(
    df: DataFrame, sightings: DataFrame, schedule: Schedule
) -> DataFrame:
    anchors = (
        explode_training_windows(sightings, schedule)
        .groupBy("target_day")
        .agg(F.max("log_date").alias("anchor_date"))
    )
    # Safe to broadcast: one row per target day.
    return df.join(broadcast(anchors), "target_day")


def _explode_target_days(
    df: DataFrame, schedule: Schedule, last_target: Column
) -> DataFrame:
    first_target = greatest(col("day_idx") + 1, lit(schedule.first_target))
    return df.withColumn(
        "target_day",
        explode_range(first_target, least(last_target, lit(schedule.last_day))),
    )


def _bitmask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position)
