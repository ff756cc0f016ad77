"""Default parameters, names and descriptions for the standard experiments."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, element_at, lit

ALPHAS = (0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95)
DEFAULT_ALPHA = 0.9
LIST_LENGTH = 2000
RIDGE_LIST_LENGTH = 2500
SHORT_LIST_LENGTH = 10
FIRST_TEST_DAY = 14

# Experiment names encode the model, its smoothing factor (if any) and the list length.
EWMA_NAME_TEMPLATE = "ex_ts_alp_{alpha:.2f}_{length}"
LINEAR_NAME_TEMPLATE = "ex_ots_{length}"
FACTOR_NAME_TEMPLATE = "ex_als_{length}"


def ewma_names(alphas: Sequence[float], k: int) -> dict[float, str]:
    names = {
        float(alpha): EWMA_NAME_TEMPLATE.format(alpha=alpha, length=k)
        for alpha in alphas
    }
    if len(set(names.values())) < len(alphas):
        raise ValueError(
            f"alphas must differ in their first two decimals, got {list(alphas)}"
        )
    return names


def ewma_name_column(alphas: Sequence[float], k: int) -> Column:
    """Map the ``alpha`` column to its experiment name."""
    name_by_alpha = create_map(
        *(lit(value) for item in ewma_names(alphas, k).items() for value in item)
    )
    return element_at(name_by_alpha, col("alpha")).alias("experiment")


def ewma_descriptions(alphas: Sequence[float], window: int, k: int) -> dict[str, str]:
    return {
        name: f"Exponential recency weights with alpha {alpha:.2f} over {window} days; {_describe_list_length(k)}."
        for alpha, name in ewma_names(alphas, k).items()
    }


def linear_name(k: int | None) -> str:
    return LINEAR_NAME_TEMPLATE.format(length="all" if k is None else k)


def linear_descriptions(window: int, k: int | None) -> dict[str, str]:
    return {
        linear_name(
            k
        ): f"Linear recency weights over {window} days; {_describe_list_length(k)}."
    }


def _describe_list_length(k: int | None) -> str:
    return "lists of any length" if k is None else f"at most {k} subnets per list"
