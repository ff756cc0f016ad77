"""Compare factor models with dense NumPy reference implementations and check their accuracy on generated data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from foreblock import cli
from foreblock.operators import als
from foreblock.operators.als import AlsParams, Objective
from foreblock.queries import inputs, models
from foreblock.queries.inputs_sql import FILED_RATINGS, TYPED_RECORDS, WINDOWS
from foreblock.session import temporary_settings
from foreblock.sources.tables import read_table
from foreblock.sources.workspace import materialize
from tests import brute_force
from tests.brute_force import FEATURES
from tests.support import (
    assert_ranked,
    assert_same_table,
    to_pandas,
    rows,
    sql_to_pandas,
    task_totals,
    read_lines,
)

ENTRY_KEYS = ["target_day", "victim_id", "subnet"]


def assert_vectors_close(
    factors: pd.DataFrame, dense_models: dict[int, brute_force.DenseAls]
) -> None:
    expected = {
        (day, *key): vector
        for day, model in dense_models.items()
        for key, vector in model.vectors().items()
    }
    keys = list(
        factors[["target_day", "side", "entity"]].itertuples(index=False, name=None)
    )
    assert sorted(keys) == sorted(expected)
    np.testing.assert_allclose(
        factors[FEATURES], [expected[key] for key in keys], rtol=1e-6, atol=1e-8
    )


def assert_rows_match(actual, expected: list[tuple], tolerance: float = 1e-6) -> None:
    actual = actual.toArrow()
    expected_table = pa.Table.from_pylist(
        [dict(zip(actual.column_names, row)) for row in expected], actual.schema
    )
    assert_same_table(actual, expected_table, tolerance)


@pytest.mark.parametrize("objective", Objective)
def test_each_objective_matches_dense_als(spark, odd_dir, any_shards, objective):
    params = AlsParams(objective, penalty=0.5, iterations=2)
    model = als.fit(
        inputs.materialize_ratings(spark, odd_dir),
        params,
        read_table(spark, odd_dir, "victim_factors"),
    )
    dense_models = brute_force.build_daily_models(odd_dir, objective.value, penalty=0.5)
    assert_vectors_close(
        to_pandas(model.as_table()),
        {day: dense.iterate(2) for day, dense in dense_models.items()},
    )


def constant_start_scales(
    ratings: pd.DataFrame, iterations: int
) -> tuple[pd.Series, pd.Series]:
    """Return the victim and subnet factor values for ALS with constant initialization.

    When all five components of a vector equal c, the update reduces to c' = sum(r * c) / (5 * sum(c * c) + 1).
    """
    scales = {"victim_id": pd.Series(0.1, ratings.victim_id.unique())}
    for side, fixed_side in [
        ("subnet", "victim_id"),
        ("victim_id", "subnet"),
    ] * iterations:
        c = ratings[fixed_side].map(scales[fixed_side])
        scales[side] = (ratings.score * c).groupby(ratings[side]).sum() / (
            5 * (c * c).groupby(ratings[side]).sum() + 1
        )
    return scales["victim_id"], scales["subnet"]


def constant_start_models(
    data_dir: str, iterations: int
) -> dict[int, brute_force.DenseAls]:
    dense_models = brute_force.build_daily_models(data_dir)
    for day, ratings in brute_force.load_rating_matrix(data_dir).groupby("target_day"):
        scales = constant_start_scales(ratings, iterations)
        dense_models[day].victims, dense_models[day].subnets = (
            np.outer(side, np.ones(5)) for side in scales
        )
    return dense_models


def test_constant_init_matches_scalar_recurrence(spark, odd_dir, any_shards):
    model = als.fit(
        inputs.materialize_ratings(spark, odd_dir),
        AlsParams(iterations=2, init="constant"),
    )
    assert_vectors_close(to_pandas(model.as_table()), constant_start_models(odd_dir, 2))


def test_init_comparison_matches_dense_als_after_ten_iterations(spark, folder):
    def top_k_sets(model: brute_force.DenseAls, k: int) -> list[set]:
        order = np.argsort(
            -np.round(model.victims @ model.subnets.T, 6), axis=1, kind="stable"
        )
        return [set(indices) for indices in order[:, :k]]

    constant_models = constant_start_models(folder, 10)
    expected = []
    for day, warm_model in brute_force.build_daily_models(folder).items():
        model_pair = constant_models[day], warm_model.iterate(10)
        rmses = (
            np.sqrt(model.squared_error() / model.rated.sum()) for model in model_pair
        )
        overlaps = (
            sum(
                len(a & b)
                for a, b in zip(*(top_k_sets(model, k) for model in model_pair))
            )
            for k in (2500, 10)
        )
        expected.append(
            (day, *rmses, sum(map(len, top_k_sets(warm_model, 2500))), *overlaps)
        )
    assert_rows_match(models.ridge_start_comparison(spark, folder), expected)


def test_implicit_als_routes_one_gram_row_to_each_shard(spark, odd_dir, tiny_shards):
    ratings = inputs.materialize_ratings(spark, odd_dir).where("target_day = 6")
    shards = als._ShardedRatings(ratings, AlsParams(Objective.IMPLICIT), ["target_day"])
    victim_factors = shards.refit_victims(shards.start(None), None)
    gram_rows = shards._routed(
        victim_factors, "victim_id", "shard", col("shard")
    ).dropna(subset="gram")
    assert victim_factors.dropna(subset="gram").count() > 5
    assert rows(gram_rows.select("shard")) == [
        (shard,) for shard in range(shards._count)
    ]


def test_saved_ridge_model_matches_ten_dense_iterations(spark, data_dir):
    dense_models = {
        day: model.iterate(10)
        for day, model in brute_force.build_daily_models(data_dir).items()
    }
    assert_vectors_close(to_pandas(models.fit_ridge_als(spark, data_dir)), dense_models)


def dense_loss_curve(data_dir: str, iterations: int) -> list[tuple]:
    curve = []
    for day, model in brute_force.build_daily_models(data_dir).items():
        for iteration in range(1, iterations + 1):
            squared_error = model.iterate().squared_error()
            l2_penalty = (model.victims**2).sum() + (model.subnets**2).sum()
            curve.append(
                (
                    day,
                    iteration,
                    np.sqrt(squared_error / model.rated.sum()),
                    squared_error + l2_penalty,
                )
            )
    return curve


def test_loss_curve(spark, odd_dir):
    assert_rows_match(
        models.ridge_als_loss_curve(spark, odd_dir), dense_loss_curve(odd_dir, 10)
    )


def test_loss_curve_with_entities_in_many_shards(spark, odd_dir, tiny_shards):
    ratings = inputs.materialize_ratings(spark, odd_dir)
    init_factors = read_table(spark, odd_dir, "victim_factors")
    assert_rows_match(
        als.ridge_loss_curve(ratings, AlsParams(iterations=2), init_factors),
        dense_loss_curve(odd_dir, 2),
    )


def test_refitted_subnet_factors_match_ridge_regression(spark, odd_dir, any_shards):
    victim_factors = brute_force.load_vectors(odd_dir, "victim_factors")
    expected = []
    for key, group in brute_force.load_rating_matrix(odd_dir).groupby(
        ["target_day", "subnet"]
    ):
        x = np.array(
            [victim_factors.get(victim, [0.1] * 5) for victim in group.victim_id]
        )
        expected.append(
            (*key, len(group), *brute_force.ridge(x, group.score.to_numpy(), 1.0))
        )
    assert_rows_match(models.refit_subnet_factors(spark, odd_dir), expected)


def test_fold_in_blacklists_match_reference(spark, odd_dir, any_shards):
    subnets = brute_force.load_vectors(odd_dir, "subnet_factors")
    ratings = brute_force.load_rating_matrix(odd_dir)
    expected = []
    for key, group in ratings[ratings.subnet.isin(subnets)].groupby(
        ["target_day", "victim_id"]
    ):
        vector = brute_force.ridge(
            np.array([subnets[subnet] for subnet in group.subnet]),
            group.score.to_numpy(),
            1.0,
        )
        for rank, (subnet, score) in enumerate(
            brute_force.top_subnets(vector, subnets, 10, 6), start=1
        ):
            expected.append((*key, subnet, score, subnet in set(group.subnet), rank))
    assert_rows_match(models.fold_in_blacklists(spark, odd_dir), expected)


def test_contribution_equals_score_from_single_rating(spark, odd_dir, any_shards):
    subnets = brute_force.load_vectors(odd_dir, "subnet_factors")
    ratings = brute_force.load_rating_matrix(odd_dir)
    expected = []
    for key, group in ratings[ratings.subnet.isin(subnets)].groupby(
        ["target_day", "victim_id"]
    ):
        x = np.array([subnets[subnet] for subnet in group.subnet])
        per_rating_factors = np.array(
            [brute_force.ridge(x, scores, 1.0) for scores in np.diag(group.score)]
        )
        for subnet, score in brute_force.top_subnets(
            per_rating_factors.sum(axis=0), subnets, 10, 6
        ):
            contributions = (
                zip(group.subnet, group.score, per_rating_factors @ subnets[subnet])
                if subnet not in set(group.subnet)
                else []
            )
            top_contributions = sorted(
                contributions, key=lambda row: (-round(row[2], 6), row[0])
            )[:3]
            expected += [
                (*key, subnet, score, *row, rank)
                for rank, row in enumerate(top_contributions, start=1)
            ]
    assert_rows_match(models.explain_factor_entries(spark, odd_dir), expected)


def test_warm_start_blacklists_contain_top_unrated_subnets(spark, odd_dir):
    expected = []
    for day, model in brute_force.build_daily_models(odd_dir).items():
        model.iterate(10)
        for victim, vector, rated in zip(model.victim_ids, model.victims, model.rated):
            unrated = {
                name: x
                for name, x, is_rated in zip(model.subnet_names, model.subnets, rated)
                if not is_rated
            }
            top_entries = brute_force.top_subnets(vector, unrated, 10, 6)
            expected += [
                (day, victim, *entry, rank)
                for rank, entry in enumerate(top_entries, start=1)
            ]
    assert_rows_match(models.warm_start_blacklists(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "report, k, max_error",
    [
        (models.ridge_als_blacklists, 2500, 0.2),
        (models.weighted_als_blacklists, 2000, 0.25),
        (models.mllib_als_blacklists, 2000, 0.25),
    ],
)
def test_blacklists_from_rating_files_complete_low_rank_matrix(
    spark, folder, report, k, max_error
):
    blacklists = to_pandas(report(spark, folder))
    ratings = (
        sql_to_pandas(f"WITH {FILED_RATINGS} FROM filed_ratings", folder)
        .groupby(ENTRY_KEYS, as_index=False)
        .max()
    )
    assert_ranked(blacklists, ["target_day", "victim_id"])
    for day, day_ratings in ratings.groupby("target_day"):
        assert day_ratings.subnet.nunique() <= k
        matrix = blacklists[blacklists.target_day == day].pivot(
            index="victim_id", columns="subnet", values="score"
        )
        assert (set(matrix.index), set(matrix.columns)) == (
            set(day_ratings.victim_id),
            set(day_ratings.subnet),
        )
        assert np.linalg.matrix_rank(matrix, tol=1e-8) <= 5
    joined = ratings.merge(blacklists, on=ENTRY_KEYS, suffixes=("", "_fitted"))
    assert ((joined.score - joined.score_fitted) ** 2).sum() < max_error * (
        joined.score**2
    ).sum()


def test_ridge_als_job_writes_top_k_subnets(spark, odd_dir, tmp_path):
    command = f"ridge-als-lists --ratings {inputs.unpack_rating_files(spark, odd_dir)} --output {tmp_path}"
    cli.main(f"{command} --init constant --iterations 2 --length 3".split())
    ratings = (
        sql_to_pandas(f"WITH {FILED_RATINGS} FROM filed_ratings", odd_dir)
        .groupby(ENTRY_KEYS, as_index=False)
        .max()
    )
    victims, subnets = constant_start_scales(ratings[ratings.target_day == 6], 2)
    expected = [
        (str(v), s, score)
        for v, c in victims.items()
        for s, score in (5 * c * subnets).nlargest(3).items()
    ]
    actual = [line.split(",") for line in read_lines(tmp_path / "lists/target_day=6")]
    assert len(subnets) > 3 and [tuple(line[:2]) for line in actual] == [
        entry[:2] for entry in expected
    ]
    assert [float(line[2]) for line in actual] == pytest.approx(
        [entry[2] for entry in expected]
    )


def held_out_ratings(data_dir: str) -> pd.DataFrame:
    ratings = brute_force.load_rating_matrix(data_dir).sort_values(ENTRY_KEYS)
    is_holdout = ratings.groupby(["target_day", "victim_id"]).cumcount() % 5 == 4
    train_keys = set(zip(ratings[~is_holdout].target_day, ratings[~is_holdout].subnet))
    return ratings[is_holdout].assign(
        cold=lambda df: [key not in train_keys for key in zip(df.target_day, df.subnet)]
    )


def test_holdout_predictions_outperform_zero_baseline(spark, folder):
    result = to_pandas(models.als_holdout_predictions(spark, folder)).sort_values(
        ENTRY_KEYS
    )
    assert (
        result[[*ENTRY_KEYS, "actual", "cold"]].values.tolist()
        == held_out_ratings(folder).values.tolist()
    )
    assert (result.predicted.isna() == result.cold).all()
    scored = result[~result.cold]
    assert ((scored.actual - scored.predicted) ** 2).sum() < 0.5 * (
        scored.actual**2
    ).sum()


def test_parameter_search(spark, folder):
    report = (
        to_pandas(models.als_parameter_search(spark, folder))
        .set_index(["reg_pct", "factors"])
        .sort_index()
    )
    assert list(report.index) == [
        (reg_pct, factors) for reg_pct in (10, 100) for factors in (2, 5, 10)
    ]
    holdout = held_out_ratings(folder).query("not cold")
    assert (report.tested == len(holdout)).all()
    np.testing.assert_allclose(report.zero_rmse, np.sqrt((holdout.score**2).mean()))
    assert list(report[report.best].test_rmse) == [report.test_rmse.min()]
    assert report.test_rmse.min() < report.zero_rmse.min()
    assert (report.loc[10].train_rmse.diff().dropna() < 0).all()


def test_implicit_als_is_competitive_with_popularity_baseline(spark, folder):
    blacklists = to_pandas(models.implicit_als_blacklists(spark, folder))
    pairs = sql_to_pandas(f"WITH {TYPED_RECORDS}, {WINDOWS} FROM linear_lists", folder)
    victims = pairs[["target_day", "victim_id"]].drop_duplicates()
    assert_ranked(blacklists, ["target_day", "victim_id"])
    assert len(blacklists) == len(blacklists.merge(victims)) == 10 * len(victims)
    popularity = pairs.groupby(["target_day", "subnet"], as_index=False).size()
    baseline = (
        popularity.sort_values(["size", "subnet"], ascending=[False, True])
        .groupby("target_day")
        .head(10)
    )
    truth = brute_force.truth(folder)
    assert (
        truth.merge(blacklists, on=ENTRY_KEYS).blocked.sum()
        >= 0.9 * truth.merge(victims.merge(baseline)).blocked.sum()
    )


@pytest.mark.parametrize(
    "wrong",
    [{"rank": 0}, {"iterations": 0}, {"penalty": 0.0}, {"penalty": float("nan")}],
)
def test_rejects_invalid_als_params(wrong):
    with pytest.raises(ValueError):
        AlsParams(**wrong)


def test_single_task_model_emits_one_row_per_victim(spark):
    num_days = spark.sparkContext.defaultParallelism
    key_exprs = (
        "int(id DIV 25000) AS target_day",
        "id % 7 AS victim_id",
        "string(id DIV 2) AS subnet",
    )
    ratings = materialize(
        spark.range(25_000 * num_days).selectExpr(
            *key_exprs, "double(id % 11) AS score"
        )
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 2 * num_days}):
        (step,) = als.iterate(ratings, AlsParams(iterations=1, init="constant"))
    assert step.gains.count() == 7 * num_days
    expected = constant_start_scales(to_pandas(ratings.where("target_day = 0")), 1)
    for vectors, scales in zip((step.model.victims, step.model.subnets), expected):
        fitted = (
            to_pandas(vectors.where("target_day = 0"))
            .set_index(scales.index.name)
            .features.str[0]
        )
        np.testing.assert_allclose(fitted[scales.index], scales)


def test_collecting_loss_curve_does_not_reshuffle_ratings(spark):
    rating_exprs = (
        "6 AS target_day",
        "id % 7 AS victim_id",
        "string(id DIV 2) AS subnet",
        "sqrt(id) AS score",
    )
    curve = als.ridge_loss_curve(
        materialize(spark.range(20_000).selectExpr(*rating_exprs)),
        AlsParams(iterations=2),
    )
    with task_totals(spark) as metrics:
        first_loss, second_loss = (objective for *_, objective in rows(curve))
    assert first_loss > second_loss > 0 and metrics["bytes"] < 20_000


def test_additional_iterations_do_not_reshuffle_ratings(spark):
    rating_exprs = (
        "6 AS target_day",
        "id % 7 AS victim_id",
        "string(id DIV 2) AS subnet",
        "sqrt(id) AS score",
    )
    ratings = materialize(spark.range(50_000).selectExpr(*rating_exprs))
    shuffle_bytes = []
    for iterations in (1, 4):
        with task_totals(spark) as metrics:
            als.fit(ratings, AlsParams(Objective.WEIGHTED, iterations=iterations))
        shuffle_bytes.append(metrics["bytes"])
    assert shuffle_bytes[1] - shuffle_bytes[0] < 50_000
