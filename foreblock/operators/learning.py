"""Train models on attack history to predict which (victim, subnet) pairs will recur."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_if,
    get,
    log,
    posexplode,
)

from foreblock.operators.keys import ENTRY_KEYS, DAY_KEYS
from foreblock.operators.regression import (
    gram_column,
    compute_moments,
    solve_normal_equations,
)
from foreblock.operators.skew import build_salted_joiners
from foreblock.operators.windows import build_attack_histories, seen_days_back
from foreblock.schedule import Schedule
from foreblock.sources.workspace import materialize


def fit_recency_weights(
    records: DataFrame, schedule: Schedule, reg_param: float = 1.0
) -> DataFrame:
    """Fit one weight per lag (``days_back``) to predict target-day attacks, by ridge regression with no intercept.

    Examples are pre-aggregated by history, so the regression runs on at most 2^window rows.
    """
    num_lags = schedule.window
    history_counts = (
        build_attack_histories(records, schedule)
        .groupBy("history")
        .agg(count("*").alias("cases"), count_if("attacked").alias("recurred"))
        .withColumn("features", array(*map(seen_days_back, range(1, num_lags + 1))))
    )
    moments = compute_moments(
        history_counts, [], num_lags, target="recurred", weight="cases"
    ).fillna(0)
    diagonal = array(*(gram_column(i, i) for i in range(num_lags)))
    fitted = solve_normal_equations(
        moments.withColumn("cases", diagonal), ["cases"], num_lags, reg_param
    )
    weights = fitted.select("cases", posexplode("features").alias("position", "weight"))
    days_back = col("position") + 1
    return weights.select(
        days_back.alias("days_back"), "weight", get("cases", "position").alias("cases")
    )


def build_attack_examples(records: DataFrame, schedule: Schedule) -> DataFrame:
    """Build one example per pair and window, with the target-day label ``attacked`` and the window's ``features``.

    The features are the pair's presence in each daily file and, for both its victim and its subnet: the neighbor
    count (log-scaled), the fraction of neighbors seen in the last file, and the mean files per neighbor (log-scaled).
    """
    histories = materialize(build_attack_histories(records, schedule))
    examples = histories
    features = [
        seen_days_back(days_back) for days_back in range(1, schedule.window + 1)
    ]
    for side, joiner in build_salted_joiners(histories, DAY_KEYS).items():
        feature_exprs = {
            f"{side}_partners": log(count("*")),
            f"{side}_freshness": avg(seen_days_back(1)),
            f"{side}_persistence": log(avg(bit_count("history"))),
        }
        stats = histories.groupBy("target_day", side).agg(
            *(expr.alias(name) for name, expr in feature_exprs.items())
        )
        examples = joiner.join(examples, stats)
        features.extend(feature_exprs)
    return examples.select(*ENTRY_KEYS, "attacked", array(*features).alias("features"))


def fit_attack_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the output of :func:`build_attack_examples`."""
    train_df = examples.withColumns(
        {
            "label": col("attacked").cast("double"),
            "features": array_to_vector("features"),
        }
    )
    return LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(train_df)


def predict_attack_probabilities(
    examples: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Predict each example's ``probability`` of an attack on its target day."""
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scored.select(
        *ENTRY_KEYS, "attacked", vector_to_array("probability")[1].alias("probability")
    )
