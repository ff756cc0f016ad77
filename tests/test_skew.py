"""Test that splitting skewed keys preserves results and that query plans remain scalable."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    inline,
    length,
    lit,
    nullif,
    row_number,
    when,
)

from foreblock.functions.sequences import explode_values
from foreblock.operators import ranking, studies
from foreblock.operators.ranking import (
    build_blacklists,
    with_row_number,
    with_running_totals,
    top_k,
    blacklist_sort_order,
)
from foreblock.operators.scoring import compute_linear_scores
from foreblock.operators.skew import (
    SaltedJoiner,
    broadcast_if_small,
    find_skewed_keys,
    assign_tiles,
    salted_join,
    tiled_join,
)
from foreblock.queries import inputs, logs
from foreblock.schedule import DEFAULT_SCHEDULE
from foreblock.session import ROWS_PER_SHARD_KEY, temporary_settings
from foreblock.sources.workspace import materialize
from tests.support import assert_same_table, get_physical_plan, rows, task_totals


@pytest.fixture(scope="module")
def ratings(spark):
    """Return 900 ratings, skewed so that a third belong to victim 0."""
    victim_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 97 + 1)
    score = nullif(col("id") % 7, lit(3))
    return materialize(
        spark.range(900)
        .select(victim_id, F.hex("id"), score)
        .toDF("victim_id", "subnet", "score")
    )


@pytest.mark.parametrize("k", [1, 5, 1000])
def test_top_k_matches_window_function(ratings, any_shards, k):
    window_spec = Window.partitionBy("victim_id").orderBy(
        *blacklist_sort_order("score")
    )
    ranked_df = ratings.withColumn("rank", row_number().over(window_spec))
    assert_same_table(
        top_k(ratings, ["victim_id"], blacklist_sort_order("score"), k),
        ranked_df.filter(col("rank") <= k),
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_sweep_entries_are_independent_of_sharding_and_broadcast(
    ratings, any_shards, monkeypatch, broadcast_limit
):
    def explode_signed_scores(df):
        return df.withColumn("sign", explode_values([1, -1])).withColumn(
            "score", col("score") * col("sign")
        )

    monkeypatch.setattr(ranking, "MAX_BROADCAST_ROWS", broadcast_limit)
    pairs_df = ratings.withColumn("target_day", lit(6))
    expected_df = build_blacklists(
        explode_signed_scores(pairs_df), 6, by=["sign"]
    ).drop("rank")
    assert_same_table(
        ranking.build_sweep_entries(pairs_df, explode_signed_scores, 6, by=["sign"]),
        expected_df,
    )


def test_running_totals_match_window_function(ratings, any_shards):
    window_spec = Window.partitionBy("victim_id").orderBy(
        *blacklist_sort_order("score")
    )
    subnet_length = length("subnet")
    expected_df = ratings.withColumns(
        {
            "position": count("*").over(window_spec),
            "letters": F.sum(subnet_length).over(window_spec),
        }
    )
    actual_df = with_running_totals(
        ratings,
        ["victim_id"],
        blacklist_sort_order("score"),
        {"position": lit(1), "letters": subnet_length},
    )
    assert_same_table(actual_df, expected_df)


def test_row_number_without_partition_keys(spark, tiny_shards):
    assert rows(with_row_number(spark.range(200), [], [desc("id")])) == [
        (row_id, 200 - row_id) for row_id in range(200)
    ]


def test_salting_splits_only_skewed_keys_into_balanced_shards(ratings, tiny_shards):
    assert rows(find_skewed_keys(ratings, ["victim_id"])) == [(0, 20)]
    joiner = SaltedJoiner(ratings, ["victim_id"], across=["subnet"])
    assert (
        joiner.split(ratings)
        .groupBy(*joiner.join_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 30
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, ratings, tiny_shards, how):
    right_df = spark.range(100).select(
        (col("id") % 50).alias("victim_id"), col("id").alias("note")
    )
    actual_df = salted_join(ratings, right_df, ["victim_id"], ["subnet"], how)
    assert_same_table(actual_df, ratings.join(right_df, "victim_id", how))


def test_tiled_join_balances_key_skewed_on_both_sides(spark, ratings, tiny_shards):
    right_df = spark.range(40).select(
        (col("id") % 2).alias("victim_id"), col("id").alias("note")
    )
    assert_same_table(
        tiled_join(ratings, right_df, ["victim_id"]),
        ratings.join(right_df, "victim_id"),
    )
    tiled_left_df, tiled_right_df = assign_tiles(ratings, right_df, ["victim_id"])
    tile_keys = ["victim_id", "_row", "_column"]
    assert (
        tiled_left_df.join(tiled_right_df, tile_keys)
        .groupBy(*tile_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 300 * 20 / 50
    )


def test_top_k_without_skew_shuffles_once_with_many_partitions(ratings):
    with temporary_settings(
        ratings.sparkSession, {"spark.sql.shuffle.partitions": 2000}
    ):
        assert (
            get_physical_plan(
                top_k(ratings, ["victim_id"], blacklist_sort_order("score"), 2000)
            ).count("Exchange")
            == 1
        )


def test_broadcast_if_small_respects_row_limit(spark, ratings):
    victims_df = ratings.select("victim_id").distinct()
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plans = [
            get_physical_plan(
                ratings.join(broadcast_if_small(victims_df, limit), "victim_id")
            )
            for limit in (98, 97)
        ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_long_blacklists_apply_partial_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        build_blacklists(inputs.entries(spark, odd_dir), 2500, by=["experiment"])
    )
    assert "2500, Partial" in plan


def test_rows_are_not_shuffled_after_exploding_per_window(spark, odd_dir):
    plan = get_physical_plan(
        compute_linear_scores(
            inputs.materialize_sightings(spark, odd_dir), DEFAULT_SCHEDULE
        )
    )
    assert "Exchange" not in plan[: plan.index("Generate")]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(logs.ground_truth(spark, odd_dir))
    assert "GreaterThanOrEqual(day_idx,6)" in plan
    assert "seen_at" not in plan


def test_sweep_with_one_skewed_key_does_not_shuffle_blacklists_for_every_run(spark):
    columns = (
        "6 AS target_day",
        "if(id < 2000, -1, id) AS victim_id",
        "md5(string(id)) AS subnet",
        "id",
    )
    pairs_df = materialize(spark.range(22_000).selectExpr(*columns))
    num_runs = 8

    def score_pairs(df):
        return (
            df.withColumn("run", explode_values(range(num_runs)))
            .withColumn("score", F.hash("id", "run") % 50)
            .drop("id")
        )

    with temporary_settings(spark, {ROWS_PER_SHARD_KEY: 1000}), task_totals(
        spark
    ) as metrics:
        blacklists_df = materialize(
            ranking.collect_ranked_entries(
                ranking.build_sweep_blacklists(pairs_df, score_pairs, 5, ["run"])
            )
        )
    expected_df = build_blacklists(score_pairs(pairs_df), 5, ["run"])
    assert_same_table(
        blacklists_df.select("*", inline("entries")).select(*expected_df.columns),
        expected_df,
    )
    assert metrics["rows"] < num_runs / 2 * pairs_df.count()


def test_prefix_length_backtest_does_not_shuffle_short_blacklists(spark):
    columns = (
        "8 AS day_idx",
        "date'2024-03-03' AS log_date",
        "id % 10 AS victim_id",
        "id || '.1.2.3' AS attacker_ip",
    )
    attacks_df = spark.range(3000).selectExpr(*columns)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), task_totals(spark) as metrics:
        report = studies.backtest_prefix_lengths(
            attacks_df, DEFAULT_SCHEDULE, (16, 24, 32), 2000
        ).collect()
    assert metrics["rows"] < sum(row.predictions for row in report) == 3000 * 3 * 5
