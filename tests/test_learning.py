"""Test learned models against the exact solution where it is unique, and by holdout accuracy otherwise."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, posexplode

from foreblock.operators import clustering, learning
from foreblock.queries import backtests, inputs, models
from foreblock.queries.inputs_sql import EWMA_LISTS, TYPED_RECORDS, WINDOWS
from foreblock.queries.logs_sql import RECURRENCE_BY_HISTORY
from foreblock.schedule import Schedule
from foreblock.sources.tables import SCHEMAS
from tests import brute_force, made_up
from tests.support import assert_ranked, assert_same_table, to_pandas, sql_to_pandas

ENTRY_KEYS = ["target_day", "victim_id", "subnet"]
TWO_TARGET_DAYS = Schedule(last_day=7)


def linear_lists(data_dir: str) -> pd.DataFrame:
    return sql_to_pandas(f"WITH {TYPED_RECORDS}, {WINDOWS} FROM linear_lists", data_dir)


def with_and_without_last_file(spark, data_dir: str):
    records = inputs.records(spark, data_dir)
    return records, records.where(col("day_idx") < TWO_TARGET_DAYS.last_day)


def test_recency_weights_match_ridge_regression_on_all_examples(spark, odd_dir):
    patterns = sql_to_pandas(RECURRENCE_BY_HISTORY, odd_dir)
    x = np.repeat(
        [[int(bit) for bit in reversed(pattern)] for pattern in patterns.pattern],
        patterns.cases,
        axis=0,
    )
    y = np.concatenate(
        [
            np.arange(cases) < recurred
            for cases, recurred in zip(patterns.cases, patterns.recurred)
        ]
    )
    weights = to_pandas(models.learned_recency_weights(spark, odd_dir)).sort_values(
        "days_back"
    )
    assert list(weights.days_back) == [1, 2, 3, 4, 5]
    assert list(weights.cases) == list(x.sum(axis=0))
    np.testing.assert_allclose(weights.weight, brute_force.ridge(x, y, 1.0))


def area_under_curve(probabilities: pd.Series, labels: pd.Series) -> float:
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (probabilities.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_attack_model_generalizes_to_holdout_days(spark, data_dir):
    scored = to_pandas(models.next_day_attack_model(spark, data_dir))
    examples = linear_lists(data_dir).merge(brute_force.truth(data_dir), how="left")
    examples["attacked"] = examples.blocked.notna()
    holdout = examples[examples.target_day >= 14]
    assert (
        len(scored)
        == len(holdout)
        == len(scored.merge(holdout, on=[*ENTRY_KEYS, "attacked"]))
    )
    assert scored.probability.between(0, 1).all()
    assert area_under_curve(scored.probability, scored.attacked) >= 0.8
    base_rate = examples[examples.target_day < 14].attacked.mean()
    assert ((scored.probability - scored.attacked) ** 2).mean() < 0.8 * (
        (base_rate - scored.attacked) ** 2
    ).mean()


def test_attack_model_auc_is_close_to_true_probability_auc(spark, odd_dir, tiny_shards):
    scored = to_pandas(models.next_day_attack_model(spark, odd_dir))
    true_probs = pd.Series(map(made_up.daily_chance, scored.victim_id, scored.subnet))
    assert (
        area_under_curve(scored.probability, scored.attacked)
        >= area_under_curve(true_probs, scored.attacked) - 0.05
    )


def test_attack_features_do_not_leak_target_day(spark, odd_dir):
    feeds = with_and_without_last_file(spark, odd_dir)
    full_df, truncated_df = (
        learning.build_attack_examples(records, TWO_TARGET_DAYS) for records in feeds
    )
    assert_same_table(
        *(
            df.select(*ENTRY_KEYS, posexplode("features"))
            for df in (full_df, truncated_df)
        )
    )


def test_model_comparison_on_synthetic_campaigns(spark, odd_dir):
    report = to_pandas(backtests.model_comparison(spark, odd_dir))
    truth = brute_force.truth(odd_dir)
    assert len(report) == len(report.drop_duplicates(["model", "target_day"])) == 4 * 12
    totals = report.groupby("model").sum()
    ctes = f"WITH {TYPED_RECORDS}, {WINDOWS}, alphas AS (SELECT 0.9::DOUBLE AS alpha), {EWMA_LISTS}"
    for model in ("linear", "ewma"):
        blacklists = sql_to_pandas(
            f"{ctes} FROM {model}_lists WHERE rank <= 50", odd_dir
        )
        assert (totals.predictions[model], totals.hit_count[model]) == (
            len(blacklists),
            truth.merge(blacklists).blocked.sum(),
        )
    campaign_attacks = truth[
        [
            made_up.daily_chance(*pair) == 0.75
            for pair in zip(truth.victim_id, truth.subnet)
        ]
    ]
    for model in ("explicit_als", "implicit_als"):
        assert totals.predictions[model] == 50 * (blacklists["rank"] == 1).sum()
        assert (
            0.9 * campaign_attacks.blocked.sum()
            <= totals.hit_count[model]
            <= totals.true_attacks[model]
        )


def test_ensemble_outperforms_recency_baseline(spark, data_dir):
    blacklists = to_pandas(models.ensemble_blacklists(spark, data_dir))
    truth = brute_force.truth(data_dir)
    assert_ranked(blacklists, ["target_day", "victim_id"])
    np.testing.assert_allclose(
        blacklists.score,
        blacklists.recency_part + blacklists.neighbor_part + blacklists.factor_part,
        atol=1e-8,
    )
    baseline = linear_lists(data_dir).query("rank <= 50")
    assert (
        truth.merge(blacklists, on=ENTRY_KEYS).blocked.sum()
        > 1.05 * truth.merge(baseline, on=ENTRY_KEYS).blocked.sum()
    )


def test_victim_clusters_have_low_within_cluster_variance(spark, folder):
    clusters = to_pandas(models.victim_clusters(spark, folder))
    vectors = brute_force.load_vectors(folder, "victim_factors")
    assert sorted(clusters.victim_id) == sorted(vectors)
    assert (
        clusters.groupby("cluster_id").victim_id.transform("min") == clusters.cluster_id
    ).all()
    points = np.array([vectors[victim] for victim in clusters.victim_id])
    centroids = pd.DataFrame(points).groupby(clusters.cluster_id).mean()
    assert len(centroids) == 5
    distances = np.linalg.norm(points - centroids.loc[clusters.cluster_id], axis=1)
    np.testing.assert_allclose(clusters.distance, distances, atol=1e-12)
    min_distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2).min(
        axis=1
    )
    assert (clusters.distance <= min_distances + 1e-9).mean() >= 0.9
    assert (clusters.distance**2).sum() < 0.75 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_equal_vectors_share_a_cluster(spark):
    vectors = [(victim, [0.1 * (victim % 3), 0.0]) for victim in range(30)]
    victim_factors = spark.createDataFrame(vectors, SCHEMAS["victim_factors"])
    clusters = to_pandas(clustering.cluster_victims(victim_factors, rank=2))
    assert (clusters.cluster_id == clusters.victim_id % 3).all()


def make_overlapping_groups(spark):
    """Build four groups of 40 victims and 40 subnets, with about 90% edge density within groups and 3% between them."""
    pairs = spark.range(160 * 160).selectExpr(
        "5 AS day_idx", "id div 160 AS victim_id", "string(id % 160) AS subnet"
    )
    return pairs.where(
        "pmod(hash(victim_id, subnet), 100) < if(victim_id div 40 = int(subnet) div 40, 90, 3)"
    )
