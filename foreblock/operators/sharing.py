"""Measure the benefit of same-day report sharing between victims over nightly blacklists alone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    collect_list,
    count,
    count_if,
    lit,
    size,
    struct,
    when,
)

from foreblock.functions.sequences import explode_values
from foreblock.operators.evaluation import (
    fill_grid,
    explode_target_days,
    filter_target_days,
    build_run_grid,
)
from foreblock.operators.keys import ATTACK_KEYS, ENTRY_KEYS, SUBNET, VICTIM
from foreblock.operators.ranking import top_k
from foreblock.operators.records import with_subnet
from foreblock.operators.skew import salted_join
from foreblock.operators.studies import WalkForwardBacktester
from foreblock.schedule import Schedule
from foreblock.sources.workspace import materialize

_DAILY_SUBNET_KEYS = ["target_day", SUBNET]


def backtest_same_day_sharing(
    records: DataFrame, schedule: Schedule, quorums: Sequence[int], k: int
) -> DataFrame:
    """Count linear-score list hits and the ``added_hits`` from warnings, per ``quorum`` and target day.

    A *report* is a record whose ``seen_at`` falls on its file's date. A warning covers an attack if ``quorum`` other
    victims reported its subnet in that file strictly before the attack's own first report. ``shared_subnets``
    counts the subnets that reach the quorum, each of which would add one blocking rule for every victim.

    Only a subnet's earliest reporters affect the result, so the rest are dropped before the join with attacks.
    This bounds the data joined for scanners, which have many reporters.
    """
    reported_at = when(
        col("seen_at").cast("date") == schedule.file_date(col("day_idx")),
        col("seen_at"),
    )
    timestamped_df = with_subnet(
        materialize(records.groupBy(*ATTACK_KEYS).agg(F.min(reported_at).alias("time")))
    )
    attacks = filter_target_days(timestamped_df, schedule)
    blacklists = WalkForwardBacktester(timestamped_df, schedule).linear_lists(k)

    reports = (
        attacks.dropna(subset="time")
        .groupBy(*ENTRY_KEYS)
        .agg(F.min("time").alias("time"))
    )
    earliest_reports = top_k(
        reports,
        _DAILY_SUBNET_KEYS,
        [asc("time"), asc(VICTIM)],
        max(quorums) + 1,
        across=VICTIM,
    )
    subnets = materialize(
        earliest_reports.groupBy(*_DAILY_SUBNET_KEYS).agg(
            collect_list(struct(VICTIM, "time")).alias("first")
        )
    )

    def is_prior_peer_report(report: Column) -> Column:
        return (report[VICTIM] != col(VICTIM)) & (report["time"] < col("time"))

    quorum = col("quorum")
    is_listed = col("listed").isNotNull()
    keys = ["quorum", "target_day"]
    hit_counts = (
        salted_join(
            attacks,
            subnets,
            _DAILY_SUBNET_KEYS,
            across=[VICTIM, "attacker_ip"],
            how="left",
        )
        .select(
            *ENTRY_KEYS,
            array_size(F.filter("first", is_prior_peer_report)).alias("warnings")
        )
        .join(
            blacklists.select(*ENTRY_KEYS, lit(True).alias("listed")),
            list(ENTRY_KEYS),
            "left",
        )
        .withColumn("quorum", explode_values(quorums))
        .groupBy(*keys)
        .agg(
            count("*").alias("true_attacks"),
            count_if(is_listed).alias("list_hits"),
            count_if(~is_listed & (col("warnings") >= quorum)).alias("added_hits"),
        )
    )
    shared_subnets = (
        subnets.withColumn("quorum", explode_values(quorums))
        .filter(size("first") >= quorum)
        .groupBy(*keys)
    )
    grid = explode_target_days(
        build_run_grid(records.sparkSession, quorum=quorums), schedule
    )
    return fill_grid(
        fill_grid(grid, hit_counts),
        shared_subnets.agg(count("*").alias("shared_subnets")),
    )
