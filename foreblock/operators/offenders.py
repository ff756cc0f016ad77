"""Worst-offender lists: baseline blacklists that require no model (Zhang, Porras and Ullrich, 2008)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from foreblock.functions.sequences import explode_range
from foreblock.operators.keys import ENTRY_KEYS, LIST_KEYS
from foreblock.operators.ranking import build_blacklists, top_k, blacklist_sort_order
from foreblock.operators.records import with_subnet
from foreblock.operators.scoring import compute_linear_scores
from foreblock.operators.windows import active_dates, get_distinct_window_values
from foreblock.schedule import Schedule


def compute_subnet_reach(sightings: DataFrame, schedule: Schedule) -> DataFrame:
    """Count distinct ``victims`` and distinct (victim, date) pairs (``victim_days``) per subnet and window."""
    by_subnet = active_dates(sightings, schedule).groupBy("target_day", "subnet")
    return by_subnet.agg(
        count("*").alias("victims"), F.sum("dates").alias("victim_days")
    )


def rank_global_worst_offenders(
    sightings: DataFrame,
    schedule: Schedule,
    k: int,
    metric_cols: Sequence[str] = ("victims", "victim_days"),
) -> DataFrame:
    """Build one global list per target day: the top ``k`` subnets by reach, ordered by ``metric_cols``."""
    reach = compute_subnet_reach(sightings, schedule).select(
        "target_day", "subnet", *metric_cols
    )
    return top_k(reach, ["target_day"], blacklist_sort_order(*metric_cols), k)


def rank_local_worst_offenders(
    records: DataFrame, schedule: Schedule, k: int
) -> DataFrame:
    """Return each victim's top ``k`` subnets by the number of distinct (address, date) pairs in the window."""
    attacks = with_subnet(
        get_distinct_window_values(
            records, ["victim_id", "attacker_ip", "log_date"], schedule
        )
    )
    return build_blacklists(
        attacks.groupBy(*ENTRY_KEYS).agg(count("*").alias("score")), k
    )


def build_padded_blacklists(
    sightings: DataFrame, schedule: Schedule, k: int
) -> DataFrame:
    """Build linear-score lists for every victim seen so far, padded to ``k`` entries from the global list.

    The global top ``k`` is always enough, because an entry is skipped only if it is already on the victim's list.
    """
    sorted_subnets = sort_array(collect_list(struct("rank", "subnet")))["subnet"]
    local_lists = (
        build_blacklists(compute_linear_scores(sightings, schedule), k)
        .groupBy(*LIST_KEYS)
        .agg(sorted_subnets.alias("own"))
    )
    top_offenders = rank_global_worst_offenders(sightings, schedule, k, ["victims"])
    global_lists = top_offenders.groupBy("target_day").agg(
        sorted_subnets.alias("common")
    )
    first_target_day = greatest(col("first_day") + 1, lit(schedule.first_target))
    victims = (
        sightings.groupBy("victim_id")
        .agg(F.min("day_idx").alias("first_day"))
        .withColumn("target_day", explode_range(first_target_day, schedule.last_day))
    )
    # Safe to broadcast: the global lists have one row of at most k subnets per target day.
    candidates = victims.join(local_lists, list(LIST_KEYS), "left").join(
        broadcast(global_lists), "target_day"
    )
    padded = F.slice(coalesce(array_union("own", "common"), "common"), 1, k)
    entries = candidates.select(
        *LIST_KEYS,
        array_size("own").alias("own"),
        posexplode(padded).alias("position", "subnet")
    )
    origin = when(col("position") < col("own"), "own").otherwise("global")
    return entries.select(
        *ENTRY_KEYS, origin.alias("origin"), (col("position") + 1).alias("rank")
    )
