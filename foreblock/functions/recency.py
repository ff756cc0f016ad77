"""Time-decay weights that favor recent attacks over older ones."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit


def linear_weight(age: Column, window_size: Column | int) -> Column:
    """``window - age``. It isn't clamped, so a date older than the window counts against the subnet."""
    return (window_size - age).cast("bigint")


def ewma(ages: Column, alpha: Column | float) -> Column:
    """Sum ``alpha * (1 - alpha) ** age`` over an array of ages sorted in ascending order.

    Floating-point addition is order-dependent. Aggregating a sorted array gives identical scores for equal sets
    of ages, regardless of partitioning.
    """
    alpha = lit(alpha)
    return aggregate(
        ages, lit(0.0), lambda acc, age: acc + alpha * F.pow(1 - alpha, age)
    )
