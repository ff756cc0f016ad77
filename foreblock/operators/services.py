"""Attack counts and trends per service. A service is a (protocol, target port) pair, with neither value normalized."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    try_divide,
)

from foreblock.functions.lines import SERVICE_FIELDS
from foreblock.operators.evaluation import filter_target_days
from foreblock.operators.keys import VICTIM
from foreblock.operators.ranking import window_by_keys
from foreblock.operators.windows import explode_training_windows
from foreblock.schedule import Schedule
from foreblock.sources.workspace import materialize


def compute_service_trends(records: DataFrame, schedule: Schedule) -> DataFrame:
    """Return one row per target day and service attacked in that day's file or in the preceding window.

    ``sources`` and ``victims`` are distinct counts per file; ``new_sources`` counts sources that didn't attack the
    service in the window. ``baseline`` is the window's daily mean of ``sources``; ``trend`` is ``sources / baseline``.
    """
    attacks = materialize(
        records.select("day_idx", *SERVICE_FIELDS, "attacker_ip", VICTIM)
    )
    daily_keys = ["day_idx", *SERVICE_FIELDS]
    source_keys = [*SERVICE_FIELDS, "attacker_ip"]
    days_since_last_seen = col("day_idx") - lag("day_idx").over(
        window_by_keys(source_keys).orderBy("day_idx")
    )
    daily_counts = materialize(
        attacks.select("day_idx", *source_keys)
        .distinct()
        .withColumn(
            "is_new", coalesce(days_since_last_seen > schedule.window, lit(True))
        )
        .groupBy(*daily_keys)
        .agg(count("*").alias("sources"), count_if("is_new").alias("new_sources"))
        .join(
            attacks.groupBy(*daily_keys).agg(count_distinct(VICTIM).alias("victims")),
            daily_keys,
        )
    )
    join_keys = ["target_day", *SERVICE_FIELDS]
    metric_cols = ["sources", "victims", "new_sources", "baseline"]
    baseline = (F.sum("sources") / schedule.window).alias("baseline")
    baselines = (
        explode_training_windows(daily_counts, schedule)
        .groupBy(*join_keys)
        .agg(baseline)
    )
    report = (
        filter_target_days(daily_counts, schedule)
        .join(baselines, join_keys, "full")
        .fillna(0, metric_cols)
    )
    trend = try_divide("sources", "baseline").alias("trend")
    return report.select(
        col("target_day").alias("day_idx"), *SERVICE_FIELDS, *metric_cols, trend
    )
