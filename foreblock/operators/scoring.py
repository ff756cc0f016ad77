"""Recency-weighted threat scores for victim-subnet pairs, based on past attack dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, datediff, posexplode, when

from foreblock.functions.recency import ewma, linear_weight
from foreblock.functions.sequences import explode_values
from foreblock.operators.keys import ENTRY_KEYS
from foreblock.operators.ranking import build_sweep_blacklists
from foreblock.operators.windows import (
    explode_training_windows,
    get_window_dates,
    compute_window_presence,
)
from foreblock.schedule import Schedule
from foreblock.sources.workspace import materialize


def compute_linear_scores(
    sightings: DataFrame, schedule: Schedule, by: Sequence[str] = ()
) -> DataFrame:
    """Score each pair by summing ``window - age`` over its distinct dates."""
    weight = linear_weight(col("age"), schedule.window)
    return (
        compute_window_presence(sightings, schedule, by)
        .groupBy(*by, *ENTRY_KEYS)
        .agg(F.sum(weight).alias("score"))
    )


def ewma_scores(pair_ages: DataFrame, alphas: Sequence[float]) -> DataFrame:
    """Compute each pair's exponentially weighted score from its ``ages``, once per ``alpha``.

    Windows are built once regardless of the number of alphas. Other columns of ``pair_ages`` are preserved.
    """
    if (
        not alphas
        or len(set(alphas)) < len(alphas)
        or not all(0 < alpha <= 1 for alpha in alphas)
    ):
        raise ValueError(
            f"alphas must be different numbers above 0 and at most 1, got {list(alphas)}"
        )
    exploded_df = pair_ages.withColumn("alpha", explode_values(map(float, alphas)))
    return exploded_df.withColumn("score", ewma(col("ages"), col("alpha"))).drop("ages")


def build_ewma_blacklists(
    pair_ages: DataFrame, alphas: Sequence[float], k: int
) -> DataFrame:
    """Return each victim's top ``k`` subnets by :func:`ewma_scores`, for every ``alpha``."""
    return build_sweep_blacklists(
        materialize(pair_ages),
        lambda pairs: ewma_scores(pairs, alphas),
        k,
        by=["alpha"],
    )


def compute_linear_scores_by_window(
    sightings: DataFrame, schedule: Schedule
) -> DataFrame:
    """Compute each pair's linear ``scores`` for windows of 1 to ``schedule.window`` days, null where it is absent.

    Only the longest window is built. A date belongs to every window that includes the latest file containing it.
    """
    window_sizes = range(1, schedule.window + 1)
    days_back = col("target_day") - col("day_idx")
    anchor_dates = (
        explode_training_windows(sightings, schedule)
        .groupBy("target_day")
        .agg(
            *(
                F.max(when(days_back <= days, col("log_date"))).alias(f"anchor_{days}")
                for days in window_sizes
            )
        )
    )

    def score_window(days: int) -> Column:
        return F.sum(
            when(
                days_back <= days,
                linear_weight(datediff(f"anchor_{days}", "log_date"), days),
            )
        )

    # Safe to broadcast: there is one row of anchor dates per target day.
    by_pair = (
        get_window_dates(sightings, schedule)
        .join(broadcast(anchor_dates), "target_day")
        .groupBy(*ENTRY_KEYS)
    )
    return by_pair.agg(array(*map(score_window, window_sizes)).alias("scores"))


def ratings_by_window(scored_pairs: DataFrame) -> DataFrame:
    """Explode :func:`compute_linear_scores_by_window` output to one rating per ``window_days``, keeping other columns."""
    ratings = scored_pairs.select(
        "*", posexplode("scores").alias("position", "score")
    ).dropna(subset="score")
    return ratings.withColumn("window_days", col("position") + 1).drop(
        "scores", "position"
    )
