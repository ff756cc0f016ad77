"""Batch solver for many small least-squares problems.

Each problem's rows are reduced to their moments by a standard aggregation. Partial aggregation runs before the
shuffle, so a problem may have any number of rows. Only the resulting small systems are solved outside the JVM.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DoubleType, StructType

from foreblock.kernels.systems import solve_batches


def gram_column(i: int, j: int) -> str:
    """Return the column name for the sum of ``x[i] * x[j]``. Only the Gram matrix's upper triangle is stored."""
    return f"gram_{min(i, j)}_{max(i, j)}"


def gram_columns(rank: int) -> list[str]:
    return [gram_column(i, j) for i, j in _upper_triangle(rank)]


def rhs_columns(rank: int) -> list[str]:
    """Return the column names for the right-hand side, the sums of ``target * x[i]``."""
    return [f"rhs_{i}" for i in range(rank)]


def compute_moments(
    df: DataFrame, keys: Sequence[str], rank: int, target: str, weight: str = "1"
) -> DataFrame:
    """Compute the ``observations`` count and the sums of ``weight * x * x'`` and ``target * x`` per key.

    ``x`` is the ``features`` column; ``target`` and ``weight`` are SQL expressions.
    """
    agg_exprs = [
        "count(*) AS observations",
        *(
            f"sum(({weight}) * features[{i}] * features[{j}]) AS {gram_column(i, j)}"
            for i, j in _upper_triangle(rank)
        ),
        *(
            f"sum(({target}) * features[{i}]) AS {name}"
            for i, name in enumerate(rhs_columns(rank))
        ),
    ]
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def solve_normal_equations(
    moments: DataFrame, keys: Sequence[str], rank: int, penalty: str | float
) -> DataFrame:
    """Solve ``(gram + penalty * I) features = rhs`` for each row of :func:`compute_moments`, keeping ``keys``.

    ``penalty`` is a positive number or SQL expression.
    """
    gram_exprs = [
        gram_column(i, j) + (f" + double({penalty})" if i == j else "")
        for i, j in _upper_triangle(rank)
    ]
    systems = moments.selectExpr(
        *keys, f"array({', '.join([*gram_exprs, *rhs_columns(rank)])}) AS system"
    )
    schema = StructType(systems.schema.fields[:-1]).add(
        "features", ArrayType(DoubleType())
    )
    return systems.mapInArrow(partial(solve_batches, rank=rank), schema)


def _upper_triangle(rank: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(rank), 2))
