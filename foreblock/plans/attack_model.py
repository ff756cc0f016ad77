"""Batch job that trains, saves and applies the next-day attack classifier."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from foreblock.operators.keys import ENTRY_KEYS
from foreblock.operators.learning import (
    build_attack_examples,
    predict_attack_probabilities,
    fit_attack_model,
)
from foreblock.schedule import DEFAULT_SCHEDULE, Schedule
from foreblock.sources.workspace import materialize


def train_and_score(
    records: DataFrame,
    model_dir: str,
    first_scored_day: int,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Train on the target days before ``first_scored_day``, and score the remaining days with the saved model.

    If the training set is empty, no model is saved and every probability defaults to 0.5.
    """
    examples = materialize(build_attack_examples(records, schedule))
    is_scoring_day = col("target_day") >= first_scored_day
    training_examples = examples.filter(~is_scoring_day)
    scoring_examples = examples.filter(is_scoring_day)
    if training_examples.isEmpty():
        return scoring_examples.select(
            *ENTRY_KEYS, "attacked", lit(0.5).alias("probability")
        )
    fit_attack_model(training_examples).write().overwrite().save(
        f"{model_dir}/classifier"
    )
    return predict_attack_probabilities(
        scoring_examples, LogisticRegressionModel.load(f"{model_dir}/classifier")
    )
