"""Factor models: one vector per victim and per subnet, whose dot product predicts the pair's rating."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from foreblock.functions.vectors import components
from foreblock.operators.keys import DAY_KEYS, SUBNET, VICTIM
from foreblock.operators.regression import (
    gram_column,
    compute_moments,
    rhs_columns,
    solve_normal_equations,
)
from foreblock.operators.skew import SaltedJoiner, build_salted_joiners
from foreblock.session import run_concurrently
from foreblock.sources.workspace import materialize

# Initial value for every component of a cold-start vector.
INITIAL_FACTOR_VALUE = 0.1


@dataclass(frozen=True)
class FactorModel:
    """Victim and subnet factor vectors for one or more models, keyed by the ``by`` columns."""

    victims: DataFrame
    subnets: DataFrame
    rank: int
    by: Sequence[str] = DAY_KEYS

    def materialized(self) -> "FactorModel":
        jobs = (
            partial(materialize, vectors) for vectors in (self.victims, self.subnets)
        )
        return FactorModel(
            *run_concurrently(self.victims.sparkSession, *jobs), self.rank, self.by
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the dot product to materialized pairs as ``predicted``. It is null if either side has no vector."""
        df = pairs
        joiners = build_salted_joiners(pairs, self.by)
        for side, vectors in ((VICTIM, self.victims), (SUBNET, self.subnets)):
            df = joiners[side].join(
                df, vectors.withColumnRenamed("features", f"{side}_vector"), "left"
            )
        predicted = expr(
            " + ".join(
                f"{VICTIM}_vector[{i}] * {SUBNET}_vector[{i}]" for i in range(self.rank)
            )
        )
        return df.select(*pairs.columns, predicted.alias("predicted"))

    def as_table(self) -> DataFrame:
        """Union the victim and subnet factors into one table with ``side``, ``entity`` and a column per component."""

        def flatten_factors(vectors: DataFrame, label: str, side: str) -> DataFrame:
            id_cols = (
                lit(label).alias("side"),
                col(side).cast("string").alias("entity"),
            )
            return vectors.select(
                *self.by, *id_cols, *components(col("features"), self.rank)
            )

        return flatten_factors(self.victims, "victim", VICTIM).unionByName(
            flatten_factors(self.subnets, "subnet", SUBNET)
        )


def constant_vector(rank: int) -> Column:
    return array_repeat(lit(INITIAL_FACTOR_VALUE), rank)


def seeded_vector(entity: Column, rank: int, seed: int) -> Column:
    """Return the constant vector with each component perturbed by up to 50%, based on a hash of the entity.

    This breaks symmetry: with equal components, every vector would stay a multiple of (1, ..., 1), a rank-one model,
    until floating-point noise made them diverge. Keeping the components positive gives all vectors the same sign.
    """
    jitters = (xxhash64(entity, lit(i), lit(seed)) / 2.0**64 for i in range(rank))
    return array(*(INITIAL_FACTOR_VALUE * (1 + jitter) for jitter in jitters))


def with_vectors(
    ratings: DataFrame, vectors: DataFrame, default: Column | None = None
) -> DataFrame:
    """Join materialized ratings to the ``features`` of whichever side ``vectors`` is keyed by.

    Ratings whose entity has no vector get ``default``, or are dropped if no default is given.
    """
    keys = vectors.drop("features").columns
    joiner = SaltedJoiner(ratings, keys, across=ratings.drop(*keys, "score").columns)
    if default is None:
        return joiner.join(ratings, vectors)
    return joiner.join(ratings, vectors, "left").withColumn(
        "features", coalesce("features", default)
    )


def build_normal_equations(ratings: DataFrame, side: str, rank: int) -> DataFrame:
    """Build the normal equations for each entity of ``side``.

    ``ratings`` must carry the other side's vectors, added by :func:`with_vectors`. Returns one row per day, entity
    and component ``i``, holding a Gram matrix row (``g1`` to ``g<rank>``) and its ``rhs``.
    """
    equations = (
        struct(
            lit(i + 1).alias("i"),
            col("observations").alias("raters"),
            *(col(gram_column(i, j)).alias(f"g{j + 1}") for j in range(rank)),
            col(rhs).alias("rhs"),
        )
        for i, rhs in enumerate(rhs_columns(rank))
    )
    return compute_moments(ratings, [*DAY_KEYS, side], rank, "score").select(
        *DAY_KEYS, side, inline(array(*equations))
    )


def refit(
    ratings: DataFrame, keys: Sequence[str], rank: int, reg_param: float
) -> DataFrame:
    """Fit one ridge regression per key, on ratings joined to the other side's vectors by :func:`with_vectors`.

    This folds entities into a saved model without modifying it. Returns ``observations`` and ``features``.
    """
    return solve_normal_equations(
        compute_moments(ratings, keys, rank, "score"),
        [*keys, "observations"],
        rank,
        reg_param,
    )
