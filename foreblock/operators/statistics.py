"""Exact statistics on logs, rating matrices and attacker behavior."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    map_from_entries,
    min_by,
    sha2,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from foreblock.functions import lines as formats
from foreblock.functions.addresses import (
    format_padded_subnet,
    subnet_key,
    subnet_to_int,
)
from foreblock.functions.sequences import explode_range, explode_pair_sides
from foreblock.operators.evaluation import (
    fill_grid,
    explode_target_days,
    build_run_grid,
)
from foreblock.operators.keys import ENTRY_KEYS, PAIR_KEYS
from foreblock.operators.records import (
    validate_log_lines,
    deduplicate_with_counts,
    is_valid_record,
)
from foreblock.operators.skew import salted_join
from foreblock.operators.windows import build_attack_histories, seen_days_back
from foreblock.schedule import Schedule
from foreblock.sources.workspace import materialize


def get_daily_attack_pairs(records: DataFrame) -> DataFrame:
    """Return the distinct victim-attacker pairs in each daily file, regardless of log date."""
    return records.select("day_idx", "victim_id", "attacker_ip").distinct()


def daily_cardinalities(records: DataFrame) -> DataFrame:
    """Count the distinct attackers, victims and subnets in each daily file."""
    return records.groupBy("day_idx").agg(
        count_distinct("attacker_ip").alias("attackers"),
        count_distinct("victim_id").alias("victims"),
        count_distinct("subnet").alias("subnets"),
    )


def corpus_totals(records: DataFrame) -> DataFrame:
    """Sum the daily cardinalities across all days. An address that appears in three files counts three times."""
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("attackers", "victims", "subnets")
    )
    return daily_cardinalities(records).agg(*totals)


def aggregate_by_subnet(records: DataFrame) -> DataFrame:
    """Count records, distinct hosts and distinct victims per daily file and subnet."""
    return records.groupBy("day_idx", "subnet").agg(
        count("*").alias("records"),
        count_distinct("attacker_ip").alias("hosts"),
        count_distinct("victim_id").alias("victims"),
    )


def build_subnet_keys(df: DataFrame) -> DataFrame:
    """Map each distinct subnet string to its integer key.

    ``status`` is ``ok`` if the key is unique to this string, ``ambiguous`` if another string has the same key,
    and ``not_ipv4`` if the string cannot be converted to a key.
    """
    subnet, key = col("subnet"), col("subnet_key")
    padded = format_padded_subnet(subnet_to_int(subnet))
    keyed_subnets = (
        df.select("subnet")
        .distinct()
        .withColumns({"subnet_key": subnet_key(subnet), "padded": padded})
    )
    # Window partitions stay small: a key has at most 27 string variants, and each invalid string gets its own.
    variant_count = count("*").over(Window.partitionBy(coalesce("padded", subnet)))
    status = (
        when(key.isNull(), "not_ipv4")
        .when(variant_count > 1, "ambiguous")
        .otherwise("ok")
    )
    return keyed_subnets.withColumn("status", status)


def audit_log_files(lines: DataFrame, schedule: Schedule) -> DataFrame:
    """Count the total, well-formed, valid, late, early and duplicate lines in each daily file.

    Duplicates are detected by SHA-256 digest to avoid shuffling the raw text.
    """
    reason = col("reason")
    digest = unhex(sha2("line", 256)).alias("digest")
    distinct_lines = deduplicate_with_counts(
        validate_log_lines(lines).select("day_idx", digest, "reason", "log_date")
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")))

    counts = distinct_lines.groupBy("day_idx").agg(
        F.sum("copies").alias("total_lines"),
        count_lines_where(~reason.eqNullSafe(formats.WRONG_TOKEN_COUNT)).alias(
            "well_formed"
        ),
        count_lines_where(reason.isNull()).alias("valid_lines"),
        count_lines_where(reason.isNull() & schedule.is_late()).alias("late_lines"),
        count_lines_where(reason.isNull() & schedule.is_early()).alias("early_lines"),
        F.sum(col("copies") - 1).alias("repeated_lines"),
    )
    return fill_grid(build_run_grid(lines.sparkSession, day_idx=schedule.days), counts)


def compute_reporting_health(feed: DataFrame, schedule: Schedule) -> DataFrame:
    """Compute each contributor's invalid, late and early record counts and longest reporting gap in days."""
    day = col("day_idx")
    by_victim_day = feed.dropna(subset="victim_id").groupBy("victim_id", "day_idx")
    daily_counts = by_victim_day.agg(
        count("*").alias("records"),
        count_if(~is_valid_record()).alias("unusable"),
        count_if(schedule.is_late()).alias("late"),
        count_if(schedule.is_early()).alias("early"),
    )
    victim_stats = daily_counts.groupBy("victim_id").agg(
        *(F.sum(name).alias(name) for name in ("records", "unusable", "late", "early")),
        count("*").alias("files"),
        sort_array(
            collect_list(when(day.between(schedule.first_day, schedule.last_day), day))
        ).alias("days"),
    )
    reporting_gaps = zip_with(
        array_prepend("days", schedule.first_day - 1),
        array_append("days", schedule.last_day + 1),
        lambda previous_day, next_day: next_day - previous_day - 1,
    )
    return victim_stats.withColumn("longest_silence", array_max(reporting_gaps)).drop(
        "days"
    )


def matrix_stats(entries: DataFrame, runs: DataFrame, schedule: Schedule) -> DataFrame:
    """Compute the size and density of the victim-by-subnet matrix for each run and target day.

    ``entries`` must be deduplicated. Days without entries get zero counts and a null density.
    """
    grid = explode_target_days(runs, schedule)
    # Ranked lists have exactly one rank-1 entry per victim, so counting those avoids a second distinct count.
    victim_count = (
        count_if(col("rank") == 1)
        if "rank" in entries.columns
        else count_distinct("victim_id")
    )
    counts = entries.groupBy(*grid.columns).agg(
        count_distinct("subnet").alias("num_attackers"),
        victim_count.alias("num_victims"),
        count("*").alias("num_ratings"),
    )
    stats = fill_grid(grid, counts).withColumn(
        "matrix_size", col("num_attackers") * col("num_victims")
    )
    return stats.withColumn("density", try_divide("num_ratings", "matrix_size"))


def compute_entity_domains(ratings: DataFrame) -> DataFrame:
    """Count the ``rated`` and ``unrated`` pairs of each victim and each subnet per target day.

    This counts all candidate pairs without computing the cross join.
    """
    entities = (
        ratings.select(*ENTRY_KEYS)
        .distinct()
        .select("target_day", explode_pair_sides())
        .groupBy("target_day", "side", "entity")
        .agg(count("*").alias("rated"))
    )
    is_victim = col("side") == "victim"
    domain_sizes = entities.groupBy("target_day").agg(
        count_if(is_victim).alias("victims"), count_if(~is_victim).alias("subnets")
    )
    candidate_count = when(is_victim, col("subnets")).otherwise(col("victims"))
    # Safe to broadcast: one row per target day.
    entities_with_sizes = entities.join(broadcast(domain_sizes), "target_day")
    return entities_with_sizes.select(
        *entities.columns, (candidate_count - col("rated")).alias("unrated")
    )


def compute_recurrence_by_history(records: DataFrame, schedule: Schedule) -> DataFrame:
    """Compute how often a pair recurs on the target day for each daily presence pattern (oldest day first)."""
    by_history = build_attack_histories(records, schedule).groupBy("history")
    counts = by_history.agg(
        count("*").alias("cases"), count_if("attacked").alias("recurred")
    )
    pattern = concat(
        *(
            seen_days_back(days_back).cast("string")
            for days_back in range(schedule.window, 0, -1)
        )
    )
    rate = col("recurred") / col("cases")
    return counts.select(
        pattern.alias("pattern"), "cases", "recurred", rate.alias("rate")
    )


def compute_attack_gap_histogram(records: DataFrame) -> DataFrame:
    """Compute a histogram of the days between consecutive attack dates for the same victim-subnet pair."""
    previous_date = lag("log_date").over(
        Window.partitionBy(*PAIR_KEYS).orderBy("log_date")
    )
    histogram = (
        records.select(*PAIR_KEYS, "log_date")
        .distinct()
        .withColumn("gap_days", datediff("log_date", previous_date))
        .dropna(subset="gap_days")
        .groupBy("gap_days")
        .agg(count("*").alias("gaps"), count_distinct(*PAIR_KEYS).alias("pairs"))
    )
    # An unpartitioned window is safe: the histogram has one row per gap length, regardless of input size.
    cumulative_window = Window.orderBy("gap_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumn(
        "cumulative_share",
        F.sum("gaps").over(cumulative_window) / F.sum("gaps").over(total_window),
    )


def compute_subnet_retention(records: DataFrame, schedule: Schedule) -> DataFrame:
    """Compute daily retention for subnet cohorts, grouped by the file in which each subnet first appears."""
    subnet_days = records.groupBy("subnet").agg(collect_set("day_idx").alias("days"))
    cohort_activity = (
        subnet_days.select(
            array_min("days").alias("first_day"), explode("days").alias("day_idx")
        )
        .groupBy("first_day", "day_idx")
        .count()
        .groupBy("first_day")
        .agg(map_from_entries(collect_list(struct("day_idx", "count"))).alias("by_day"))
    )
    cohorts = cohort_activity.withColumn(
        "day_idx", explode_range(col("first_day"), schedule.last_day)
    ).select(
        "first_day",
        "day_idx",
        try_element_at("by_day", "first_day").alias("cohort_size"),
        coalesce(try_element_at("by_day", "day_idx"), lit(0)).alias("active"),
    )
    return cohorts.withColumn("active_share", col("active") / col("cohort_size"))


def count_early_warnings(records: DataFrame) -> DataFrame:
    """Count the early warnings that each victim's logs provide to other victims.

    ``discovered`` counts the subnets that no victim reported in an earlier file. ``warnings`` counts the victims
    that those subnets first attacked in later files, and ``mean_lead_days`` is the mean lead time in daily files.
    """
    first_seen = materialize(
        records.groupBy(*PAIR_KEYS).agg(F.min("day_idx").alias("day"))
    )
    new_victims_by_subnet = (
        first_seen.groupBy("subnet", "day").count().groupBy("subnet")
    )
    subnet_stats = new_victims_by_subnet.agg(
        F.min("day").alias("day"),
        (F.sum("count") - min_by("count", "day")).alias("followers"),
        (F.sum(col("count") * col("day")) - F.sum("count") * F.min("day")).alias(
            "lead_days"
        ),
    )
    by_victim = salted_join(
        first_seen, subnet_stats, ["subnet", "day"], across=["victim_id"], how="left"
    ).groupBy("victim_id")
    return by_victim.agg(
        count("*").alias("subnets"),
        count("followers").alias("discovered"),
        coalesce(F.sum("followers"), lit(0)).alias("warnings"),
        try_divide(F.sum("lead_days"), F.sum("followers")).alias("mean_lead_days"),
    )
