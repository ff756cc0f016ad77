"""Merge overlapping or nearby intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from foreblock.operators.ranking import window_by_keys


def with_run_start(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column | int,
) -> DataFrame:
    """Label each interval with ``run_start``, the start of the contiguous run it belongs to.

    An interval continues a run if it starts at most ``max_gap`` after the latest end of all preceding intervals.
    Each key is processed by a single task, so callers must choose keys with a bounded number of intervals.
    """
    window = window_by_keys(keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col(start_col) > max_previous_end + max_gap, lit(True))
    with_starts = df.withColumn("run_start", when(is_run_start, col(start_col)))
    return with_starts.withColumn("run_start", F.max("run_start").over(window))


def merge_ranges(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge overlapping or adjacent inclusive integer ranges within each key."""
    runs = with_run_start(df, keys, start_col, end_col, max_gap=1)
    return runs.groupBy(*keys, col("run_start").alias(start_col)).agg(
        F.max(end_col).alias(end_col)
    )
