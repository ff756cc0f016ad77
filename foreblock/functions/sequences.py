"""Generator expressions, mostly for turning loop variables such as days and parameters into rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)


def explode_values(values: Iterable) -> Column:
    """Explode a small collection of literals into one row per value."""
    return explode(lit(list(values)))


def explode_range(start: Column | int, end: Column | int) -> Column:
    """Generate one row per integer from ``start`` to ``end`` inclusive, or no rows if ``start > end``."""
    start, end = lit(start), lit(end)
    return explode(when(start <= end, sequence(start, end)))


def explode_pair_sides() -> Column:
    """Explode a victim-subnet pair into two (``side``, ``entity``) rows, one per side."""
    entity_by_side = create_map(
        lit("victim"), col("victim_id").cast("string"), lit("subnet"), col("subnet")
    )
    return explode(entity_by_side).alias("side", "entity")


def explode_if(condition: Column, *columns: str) -> Column:
    """Generate one row of ``columns`` if the condition is true, and no rows otherwise.

    Use this to filter on columns that are expensive to compute. Spark would push a ``where`` below their projection
    and recompute them for every reference in the condition; a generator is not pushed down.
    """
    return inline(when(condition, array(struct(*columns))))
