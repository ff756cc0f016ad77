"""Queries for model training, evaluation and serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint

from foreblock.functions.vectors import components
from foreblock.operators import (
    als,
    clustering,
    collaborative,
    ensemble,
    factors,
    learning,
    statistics,
)
from foreblock.operators.als import AlsParams, Objective
from foreblock.operators.factor_search import top_subnets
from foreblock.operators.keys import PAIR_KEYS, SUBNET
from foreblock.operators.records import sightings
from foreblock.operators.studies import WalkForwardBacktester
from foreblock.plans import attack_model, chain, factor_models
from foreblock.plans.experiments import (
    FIRST_TEST_DAY,
    LIST_LENGTH,
    RIDGE_LIST_LENGTH,
    SHORT_LIST_LENGTH,
)
from foreblock.queries import inputs
from foreblock.schedule import DEFAULT_SCHEDULE
from foreblock.sources.tables import read_table

RIDGE = AlsParams(Objective.RIDGE)
WEIGHTED = AlsParams(Objective.WEIGHTED)
SCORE_DECIMALS = 9


def ridge_als_blacklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build top-2500 blacklists, including unseen attackers, from rating files with one ridge ALS model per day."""
    io_dirs = (inputs.unpack_rating_files(spark, data_dir), inputs.output_folder(spark))
    return factor_models.publish_factor_lists(
        spark, *io_dirs, RIDGE, RIDGE_LIST_LENGTH, gzip=True
    )


def weighted_als_blacklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build top-2000 blacklists from rating files, scaling ALS regularization by each entity's rating count."""
    io_dirs = (inputs.unpack_rating_files(spark, data_dir), inputs.output_folder(spark))
    return factor_models.publish_factor_lists(
        spark, *io_dirs, WEIGHTED, LIST_LENGTH, gzip=True
    )


def mllib_als_blacklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the :func:`weighted_als_blacklists` job using MLlib to fit the model."""
    io_dirs = (inputs.unpack_rating_files(spark, data_dir), inputs.output_folder(spark))
    return factor_models.publish_factor_lists(
        spark, *io_dirs, WEIGHTED, LIST_LENGTH, mllib=True, gzip=True
    )


def logs_to_als_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build linear ratings and an ALS model from raw log files and return the daily hit counts of both."""
    return chain.logs_to_factor_backtest(
        spark, inputs.unpack_log_files(spark, data_dir), inputs.output_folder(spark)
    )


def entity_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rated and unrated pairs for every victim and subnet in each day's rating matrix."""
    return statistics.compute_entity_domains(read_table(spark, data_dir, "ratings"))


def factor_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each subnet's normal equations from the saved victim factors, with one row per component."""
    equations = factors.build_normal_equations(
        _load_ratings_with_victim_vectors(spark, data_dir), SUBNET, RIDGE.rank
    )
    double_columns = (name for name, dtype in equations.dtypes if dtype == "double")
    return equations.withColumns(
        {name: F.round(name, SCORE_DECIMALS) for name in double_columns}
    )


def refit_subnet_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each day's subnet factors against the saved victim factors, including those of new subnets."""
    keys = ["target_day", SUBNET]
    subnets = factors.refit(
        _load_ratings_with_victim_vectors(spark, data_dir),
        keys,
        RIDGE.rank,
        RIDGE.penalty,
    )
    return subnets.select(
        *keys,
        col("observations").alias("raters"),
        *components(col("features"), RIDGE.rank)
    )


def fit_ridge_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload one ridge ALS model per day, warm-starting from the saved victim factors."""
    ratings = inputs.ratings(spark, data_dir)
    victim_factors = read_table(spark, data_dir, "victim_factors")
    return factor_models.train_model(
        ratings, inputs.output_folder(spark), RIDGE, victim_factors
    ).as_table()


def fit_weighted_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload one weighted ALS model per day."""
    return factor_models.train_model(
        inputs.ratings(spark, data_dir), inputs.output_folder(spark), WEIGHTED
    ).as_table()


def ridge_als_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss of :func:`fit_ridge_als` per iteration, to check convergence within ten iterations."""
    victim_factors = read_table(spark, data_dir, "victim_factors")
    return als.ridge_loss_curve(
        inputs.materialize_ratings(spark, data_dir), RIDGE, victim_factors
    )


def ridge_start_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ridge model's error and top-2500 blacklists under constant and warm-start initialization."""
    victims = read_table(spark, data_dir, "victim_factors")
    return collaborative.compare_starts(
        inputs.materialize_ratings(spark, data_dir), victims, RIDGE, RIDGE_LIST_LENGTH
    )


def score_factor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 2500 subnets for each victim, scored with the saved factors."""
    victims, subnets = (
        read_table(spark, data_dir, name)
        for name in ("victim_factors", "subnet_factors")
    )
    blacklists = top_subnets(victims, subnets, RIDGE_LIST_LENGTH, SCORE_DECIMALS)
    return blacklists.select(*PAIR_KEYS, col("sort_score").alias("score"), "rank")


def fold_in_blacklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily top-10 blacklists for new and existing victims from the saved subnet factors, without retraining."""
    subnets = read_table(spark, data_dir, "subnet_factors")
    return collaborative.fold_in_blacklists(
        inputs.materialize_ratings(spark, data_dir), subnets, SHORT_LIST_LENGTH
    )


def explain_factor_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing attackers for each unseen victim-subnet pair in :func:`fold_in_blacklists`."""
    subnets = read_table(spark, data_dir, "subnet_factors")
    return collaborative.explain_fold_in(
        inputs.materialize_ratings(spark, data_dir), subnets, SHORT_LIST_LENGTH
    )


def warm_start_blacklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each victim's top 10 unseen attackers with the :func:`fit_ridge_als` model."""
    ratings = inputs.materialize_ratings(spark, data_dir)
    model = als.fit(ratings, RIDGE, read_table(spark, data_dir, "victim_factors"))
    return collaborative.unseen_blacklists(model, ratings, SHORT_LIST_LENGTH)


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted ALS model's predictions on a 20% holdout of the ratings."""
    return collaborative.holdout_predictions(inputs.ratings(spark, data_dir), WEIGHTED)


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weighted ALS model's holdout RMSE over a grid of three ranks and two regularization values."""
    report = collaborative.parameter_search(
        inputs.ratings(spark, data_dir), WEIGHTED, (2, 5, 10), (0.1, 1.0)
    )
    param_columns = (
        col("rank").alias("factors"),
        rint(col("penalty") * 100).cast("int").alias("reg_pct"),
    )
    return report.select(
        *param_columns, "tested", "zero_rmse", "train_rmse", "test_rmse", "best"
    )


def implicit_als_blacklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build top-10 blacklists from the logs with implicit-feedback ALS, treating unobserved pairs as weak negatives."""
    model = collaborative.implicit_model(
        sightings(inputs.records(spark, data_dir)), DEFAULT_SCHEDULE
    )
    return collaborative.factor_blacklists(model, SHORT_LIST_LENGTH)


def ensemble_blacklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend recency, neighbor and factor predictions into top-50 blacklists, weighted by hits on previous days."""
    return ensemble.ensemble_blacklists(
        WalkForwardBacktester(inputs.records(spark, data_dir)), k=50
    )


def learned_recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a recency weight for each of the last five days from the logs instead of assuming fixed weights."""
    return learning.fit_recency_weights(
        inputs.records(spark, data_dir), DEFAULT_SCHEDULE
    )


def next_day_attack_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known pair's attack probability on the last four days with a classifier trained on earlier days."""
    return attack_model.train_and_score(
        inputs.records(spark, data_dir), inputs.output_folder(spark), FIRST_TEST_DAY
    )


def victim_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster victims by their saved factors into five groups, each of which could share a blacklist."""
    return clustering.cluster_victims(
        read_table(spark, data_dir, "victim_factors"), RIDGE.rank
    )


def _load_ratings_with_victim_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    victims = read_table(spark, data_dir, "victim_factors")
    return factors.with_vectors(
        inputs.materialize_ratings(spark, data_dir),
        victims,
        factors.constant_vector(RIDGE.rank),
    )
