"""Combine, compare and export blacklists from multiple experiments.

Unless stated otherwise, ``entries`` has one row per experiment, target day, victim and subnet.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    floor,
    inline,
    lead,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from foreblock.functions.addresses import cidr, format_padded_subnet, subnet_to_int
from foreblock.functions.sequences import explode_range, explode_if
from foreblock.operators.evaluation import fill_grid
from foreblock.operators.intervals import merge_ranges
from foreblock.operators.keys import ENTRY_KEYS, LIST_KEYS, PAIR_KEYS
from foreblock.operators.ranking import build_blacklists
from foreblock.operators.skew import broadcast_if_small
from foreblock.sources.workspace import checkpoint

_SUBNETS_PER_FIRST_OCTET = 65_536


def fuse_rankings(entries: DataFrame, k: int, max_points: int = 20) -> DataFrame:
    """Fuse all experiments' rankings into one blacklist per victim and day using a Borda count.

    Only ranks are used, since score scales differ between experiments. Rank 1 earns ``max_points`` and each later
    rank one point less, down to a minimum of one. Only the top ``max_points`` entries of each list need to be ranked.
    """
    top_entries = build_blacklists(entries, max_points, by=["experiment"])
    bonus = top_entries.select(
        *ENTRY_KEYS, (max_points - col("rank")).alias("points"), lit(0).alias("sources")
    )
    votes = entries.select(
        *ENTRY_KEYS, lit(1).alias("points"), lit(1).alias("sources")
    ).unionByName(bonus)
    totals = votes.groupBy(*ENTRY_KEYS).agg(
        F.sum("points").alias("points"), F.sum("sources").alias("sources")
    )
    return build_blacklists(totals, k, score="points")


def get_delivery_days(entries: DataFrame) -> DataFrame:
    """Return each experiment's distinct target days, each with its ``next_day`` (null for the last)."""
    next_day = lead("target_day").over(
        Window.partitionBy("experiment").orderBy("target_day")
    )
    return (
        entries.select("experiment", "target_day")
        .distinct()
        .withColumn("next_day", next_day)
    )


def get_latest_deliveries(entries: DataFrame) -> DataFrame:
    """Return the entries for each experiment's latest target day."""
    latest_days = entries.groupBy("experiment").agg(
        F.max("target_day").alias("target_day")
    )
    return entries.join(
        broadcast_if_small(latest_days), ["experiment", "target_day"], "left_semi"
    )


def compute_firewall_deltas(entries: DataFrame) -> DataFrame:
    """Compute the ``add`` and ``remove`` actions between consecutive deliveries of each experiment.

    Each entry emits +1 on its own day and -1 on the next delivery day, so unchanged entries cancel out.
    """
    deltas = array(
        struct(col("target_day"), lit(1).alias("step")),
        struct(col("next_day").alias("target_day"), lit(-1).alias("step")),
    )
    return (
        entries.join(
            broadcast_if_small(get_delivery_days(entries)), ["experiment", "target_day"]
        )
        .select("experiment", *PAIR_KEYS, inline(deltas))
        .dropna(subset="target_day")
        .groupBy("experiment", *ENTRY_KEYS)
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
        .select(
            "experiment",
            *ENTRY_KEYS,
            when(col("step") > 0, "add").otherwise("remove").alias("action"),
        )
    )


def compute_overlap(entries: DataFrame) -> DataFrame:
    """Compute the shared entry count and Jaccard similarity for each pair of experiments on each day.

    Entries are pre-aggregated by the set of experiments that list them, so only those counts are exploded into pairs.
    """
    memberships = entries.groupBy(*ENTRY_KEYS).agg(
        sort_array(collect_set("experiment")).alias("experiments")
    )
    counts = (
        memberships.groupBy("target_day", "experiments")
        .count()
        .withColumn("experiment_a", explode("experiments"))
        .withColumn("experiment_b", explode("experiments"))
        .groupBy("target_day", "experiment_a", "experiment_b")
        .agg(F.sum("count").alias("shared"))
    )
    counts = checkpoint(counts)
    sizes = counts.filter(col("experiment_a") == col("experiment_b"))
    sizes_a = sizes.select(
        "target_day", "experiment_a", col("shared").alias("entries_a")
    )
    sizes_b = sizes.select(
        "target_day", "experiment_b", col("shared").alias("entries_b")
    )
    pairs = sizes_a.join(sizes_b, "target_day").filter(
        col("experiment_a") < col("experiment_b")
    )
    report = fill_grid(
        pairs.select(
            "target_day", "experiment_a", "experiment_b", "entries_a", "entries_b"
        ),
        counts,
    )
    union_size = col("entries_a") + col("entries_b") - col("shared")
    return report.withColumn("similarity", col("shared") / union_size)


def build_address_ranges(blacklists: DataFrame) -> DataFrame:
    """Merge each blacklist's IPv4 subnets into maximal contiguous ranges, ignoring duplicates and non-IPv4 values."""
    first, last = col("first"), col("last")
    return _merge_adjacent_subnets(blacklists).select(
        "experiment",
        *LIST_KEYS,
        format_padded_subnet(first).alias("first_subnet"),
        format_padded_subnet(last).alias("last_subnet"),
        (last - first + 1).cast("bigint").alias("subnets"),
    )


def build_cidr_blocks(blacklists: DataFrame) -> DataFrame:
    """Return the fewest CIDR blocks that exactly cover :func:`build_address_ranges`, each with a ``subnets`` count.

    Among a range's aligned blocks of a given size, only the first and last can have a sibling outside the range.
    """
    level = col("level")
    low = col("low")
    high = col("high")
    size = F.pow(2, level).cast("bigint")
    return (
        _merge_adjacent_subnets(blacklists)
        .withColumn(
            "level", explode_range(0, length(F.bin(col("last") - col("first") + 1)) - 1)
        )
        .withColumns(
            {
                "low": ceil(col("first") / size),
                "high": floor((col("last") + 1) / size) - 1,
            }
        )
        .filter(low <= high)
        .withColumn(
            "block", explode(array(when(low % 2 == 1, low), when(high % 2 == 0, high)))
        )
        .dropna(subset="block")
        .select(
            "experiment",
            *LIST_KEYS,
            cidr(col("block") * size, 24 - level).alias("cidr"),
            size.alias("subnets"),
        )
    )


def _merge_adjacent_subnets(blacklists: DataFrame) -> DataFrame:
    """Merge each blacklist's adjacent subnets into ranges of subnet numbers from ``first`` to ``last``.

    Ranges are merged within each first octet, which has at most 65,536 subnets. Only ranges on an octet boundary,
    at most 512 per list, are then merged across octets. This avoids sorting an entire list in a single task.
    """
    list_keys = ["experiment", *LIST_KEYS]
    first, last = col("first"), col("last")
    parsed = blacklists.dropna(subset="victim_id").withColumn(
        "first", subnet_to_int(col("subnet"))
    )
    subnet_numbers = parsed.select(
        *list_keys, explode_if(first.isNotNull(), "first")
    ).distinct()
    unit_ranges = subnet_numbers.withColumns(
        {"last": first, "octet": floor(first / _SUBNETS_PER_FIRST_OCTET)}
    )
    octet_ranges = merge_ranges(unit_ranges, [*list_keys, "octet"], "first", "last")
    on_boundary = (first % _SUBNETS_PER_FIRST_OCTET == 0) | (
        (last + 1) % _SUBNETS_PER_FIRST_OCTET == 0
    )
    return merge_ranges(
        octet_ranges.withColumn("inland", when(~on_boundary, first)),
        [*list_keys, "inland"],
        "first",
        "last",
    )
