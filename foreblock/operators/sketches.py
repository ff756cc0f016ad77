"""Approximate aggregations using mergeable sketches, whose size doesn't depend on the record count."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    shiftright,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from foreblock.functions.sequences import explode_range
from foreblock.operators.evaluation import build_run_grid
from foreblock.operators.keys import ENTRY_KEYS, PAIR_KEYS
from foreblock.schedule import Schedule

# Theta sketches retain 2^14 hashes: counts are exact below that, with a standard error of 0.8% above.
_LOG2_SKETCH_SIZE = 14
_HEAVY_HITTER_COUNTERS_PER_SHARE = 40

# A Bloom filter block is four 64-bit words, and an entry sets two bits in each. At 16 entries per block, the
# false positive rate is about 1 in 700.
_BLOOM_WORDS = ("word_0", "word_1", "word_2", "word_3")
_ENTRIES_PER_BLOOM_BLOCK = 16


def build_daily_sketches(
    records: DataFrame, sketch_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per daily file with a theta sketch for each named column set in ``sketch_cols``.

    A sketch is the set of smallest hashes, so it is unaffected by duplicates or record order.
    """
    sketches = (
        theta_sketch_agg(xxhash64(*columns), _LOG2_SKETCH_SIZE).alias(name)
        for name, columns in sketch_cols.items()
    )
    return records.groupBy("day_idx").agg(*sketches)


def estimate_daily_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily distinct counts from the output of :func:`build_daily_sketches`."""
    return sketches.withColumns(
        {name: theta_sketch_estimate(name) for name in sketches.drop("day_idx").columns}
    )


def estimate_range_counts(sketches: DataFrame, schedule: Schedule) -> DataFrame:
    """Estimate distinct counts for every inclusive day range, using only :func:`build_daily_sketches` output."""
    sketch_cols = sketches.drop("day_idx").columns
    daily_sketches = build_run_grid(sketches.sparkSession, day_idx=schedule.days).join(
        sketches, "day_idx", "left"
    )
    ranges = daily_sketches.withColumn(
        "first_day", explode_range(schedule.first_day, col("day_idx"))
    )
    cumulative_window = Window.partitionBy("first_day").orderBy("day_idx")
    estimates = (
        theta_sketch_estimate(
            theta_union_agg(name, _LOG2_SKETCH_SIZE).over(cumulative_window)
        )
        for name in sketch_cols
    )
    return ranges.select("first_day", "day_idx", *estimates).toDF(
        "first_day", "last_day", *sketch_cols
    )


def find_heavy_hitter_subnets(records: DataFrame, share: float) -> DataFrame:
    """Return every subnet with at least ``share`` of a file's records, and none with less than half of that.

    A frequent-items sketch with m counters has an error below 4/m of the record count, here a tenth of ``share``.
    Thresholding its estimates at three quarters of ``share`` therefore satisfies both guarantees.
    """
    max_items = int(2 / share)
    num_counters = int(_HEAVY_HITTER_COUNTERS_PER_SHARE / share)
    frequent_items = call_function(
        "approx_top_k", col("subnet"), lit(max_items), lit(num_counters)
    )
    return (
        records.groupBy("day_idx")
        .agg(count("*").alias("total"), frequent_items.alias("frequent"))
        .select("day_idx", "total", inline("frequent"))
        .filter(col("count") >= 0.75 * share * col("total"))
        .select("day_idx", col("item").alias("subnet"), col("count").alias("records"))
    )


def estimate_score_quantiles(
    entries: DataFrame, percentiles: Sequence[int], accuracy: int = 2000
) -> DataFrame:
    """Estimate score percentiles per experiment and day, with a rank error of about ``1 / accuracy``."""
    thresholds = percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], accuracy
    )
    by_experiment_day = entries.dropna(subset="score").groupBy(
        "experiment", "target_day"
    )
    summaries = by_experiment_day.agg(
        count("*").alias("scores"), thresholds.alias("thresholds")
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "thresholds")).alias(
        "pct", "threshold"
    )
    quantiles_df = summaries.select("experiment", "target_day", "scores", quantiles)
    return quantiles_df.select("experiment", "target_day", "pct", "scores", "threshold")


def build_bloom_filters(entries: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of each day's blacklisted pairs (Putze, Sanders and Singler, 2007).

    A filter is a table with one row per block. It grows by two bytes per entry and needn't fit on one machine.
    """
    distinct_entries = entries.select(*ENTRY_KEYS).distinct()
    block_counts = distinct_entries.groupBy("target_day").agg(
        ceil(count("*") / _ENTRIES_PER_BLOOM_BLOCK).alias("blocks")
    )
    words = (
        bit_or(_bloom_bitmask(word_idx)).alias(word)
        for word_idx, word in enumerate(_BLOOM_WORDS)
    )
    return (
        _assign_bloom_blocks(distinct_entries, block_counts)
        .groupBy("target_day", "blocks", "block")
        .agg(*words)
    )


def probe_bloom_filters(probes: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the probes matching :func:`build_bloom_filters`: all blacklisted ones, plus a few false positives."""
    block_counts = filters.groupBy("target_day").agg(F.max("blocks").alias("blocks"))
    joined_df = _assign_bloom_blocks(probes, block_counts).join(
        filters.drop("blocks"), ["target_day", "block"]
    )
    missing_bits = (
        _bloom_bitmask(word_idx).bitwiseAND(bitwise_not(word))
        for word_idx, word in enumerate(_BLOOM_WORDS)
    )
    return joined_df.filter(reduce(and_, (bits == 0 for bits in missing_bits))).select(
        *probes.columns
    )


def _assign_bloom_blocks(pairs: DataFrame, block_counts: DataFrame) -> DataFrame:
    # Safe to broadcast: there is one block count per target day.
    joined_df = pairs.join(broadcast(block_counts), "target_day")
    return joined_df.withColumns(
        {
            "block": pmod(xxhash64(*PAIR_KEYS), "blocks"),
            "pattern": xxhash64(*ENTRY_KEYS),
        }
    )


def _bloom_bitmask(word_idx: int) -> Column:
    """Return a pair's two-bit mask for one word. Each bit position comes from six bits of the ``pattern`` hash."""
    shifts = (
        shiftright("pattern", 12 * word_idx + offset).bitwiseAND(63).cast("int")
        for offset in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), shift) for shift in shifts
    )
    return first_bit.bitwiseOR(second_bit)
