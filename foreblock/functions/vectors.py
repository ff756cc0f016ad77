"""Arithmetic on factor vectors stored as ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    greatest,
    lit,
    rint,
    sqrt,
    transform,
    try_divide,
    zip_with,
)


def dot(left: Column, right: Column) -> Column:
    return _array_sum(zip_with(left, right, lambda x, y: x * y))


def squared_norm(vector: Column) -> Column:
    return dot(vector, vector)


def length(vector: Column) -> Column:
    return sqrt(squared_norm(vector))


def squared_distance(left: Column, right: Column) -> Column:
    return _array_sum(zip_with(left, right, lambda x, y: (x - y) * (x - y)))


def quantize_direction(vector: Column, resolution: int) -> Column:
    """Scale the vector so its largest absolute component equals ``resolution``, then round to integers."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    scale = coalesce(try_divide(lit(resolution), max_abs), lit(0))
    return transform(vector, lambda x: rint(x * scale).cast("int"))


def components(vector: Column, rank: int) -> list[Column]:
    """Split the vector into columns ``f1`` to ``f<rank>``."""
    return [vector[i].alias(f"f{i + 1}") for i in range(rank)]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
