"""Matrix factorisation by alternating least squares (ALS), with one independent model per target day.

All days are fitted in the same pass, since the day is just another grouping key. Each model's ratings are partitioned
once, by subnet, into shards of bounded size. An iteration then takes two shuffles. First, each shard receives its
victim vectors, refits its subnets, and computes partial sums of each victim's normal equations. Then the partial sums
are aggregated by victim and solved. A skewed victim is spread over all shards and costs one row per shard.

A subnet with too many ratings for one shard is split across extra shards, and is solved from partial sums in the
same way as the victims.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from enum import Enum
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from foreblock.functions.sequences import explode_range
from foreblock.functions.vectors import dot
from foreblock.kernels.als import ShardKernel, partial_sums_width
from foreblock.kernels.systems import triangle_size
from foreblock.operators.factors import FactorModel, constant_vector, seeded_vector
from foreblock.operators.keys import OTHER_SIDE, DAY_KEYS, SUBNET, VICTIM
from foreblock.operators.ranking import window_by_keys
from foreblock.operators.records import union_with_labels
from foreblock.operators.regression import gram_columns, compute_moments
from foreblock.operators.skew import (
    SaltedJoiner,
    find_skewed_keys,
    split_by_keys,
    choose_partition_count,
)
from foreblock.operators.tiles import apply_to_cogroups, build_schema_ddl
from foreblock.session import ratings_per_shard, rows_per_shard
from foreblock.sources.workspace import make_loop_materializer, materialize

_ITERATIONS_PER_PLAN = 3
# Memory budget for a shard's victim partial sums, in doubles per rating of shard capacity.
_SUMS_PER_RATING = 12
# With fewer shards, co-locating subnets that share victims costs more than it saves.
_MIN_SHARDS_FOR_LEADS = 4
_VECTOR_SCHEMA = "features array<double>"
_PARTIAL_SUMS_SCHEMA = "sums binary, subnet_squares double"


class Objective(Enum):
    """The loss function to minimise.

    ``RIDGE``     squared error on rated pairs, plus the penalty times each vector's squared norm.
    ``WEIGHTED``  the same with each vector's penalty multiplied by its number of ratings (Zhou et al., 2008).
    ``IMPLICIT``  error against 1 on rated pairs, weighted ``1 + score``, and against 0 on all others, weighted 1,
                  with the ridge penalty (Hu, Koren and Volinsky, 2008).
    """

    RIDGE = "ridge"
    WEIGHTED = "weighted"
    IMPLICIT = "implicit"


class Init(str, Enum):
    """How victim vectors are initialized when none are provided.

    ``SEEDED``    the constant vector with a different perturbation for each victim.
    ``CONSTANT``  the constant vector. In exact arithmetic the components of every vector then stay equal, but
                  floating-point error would soon make them diverge. A single scalar is therefore fitted per
                  vector: its signed projection onto the diagonal.
    """

    SEEDED = "seeded"
    CONSTANT = "constant"


@dataclass(frozen=True)
class AlsParams:
    """ALS hyperparameters. ``penalty`` may name one of the model key columns, to fit several penalties at once."""

    objective: Objective = Objective.RIDGE
    rank: int = 5
    penalty: float | str = 1.0
    iterations: int = 10
    seed: int = 0
    init: Init | str = Init.SEEDED

    def __post_init__(self) -> None:
        object.__setattr__(self, "init", Init(self.init))
        if self.rank < 1 or self.iterations < 1:
            raise ValueError("rank and iterations must be at least 1")
        if not isinstance(self.penalty, str) and not self.penalty > 0:
            raise ValueError(f"the penalty must be positive, got {self.penalty}")


class IterationState(NamedTuple):
    """The state after an iteration.

    Summing a model's rows in ``gains`` gives the reduction in the objective due to its victim vectors (``gain``)
    and the squared norms of its vectors (``victim_squares`` and ``subnet_squares``).
    """

    iteration: int
    model: FactorModel
    gains: DataFrame


def fit(
    ratings: DataFrame,
    params: AlsParams,
    initial_factors: DataFrame | None = None,
    by: Sequence[str] = DAY_KEYS,
) -> FactorModel:
    """Return the final model from :func:`iterate`, materialized while the shards are still cached."""
    with closing(iterate(ratings, params, initial_factors, by)) as states:
        return next(
            state for state in states if state.iteration == params.iterations
        ).model.materialized()


def iterate(
    ratings: DataFrame,
    params: AlsParams,
    initial_factors: DataFrame | None = None,
    by: Sequence[str] = DAY_KEYS,
    keep_all: bool = False,
) -> Iterator[IterationState]:
    """Alternately refit all subnets and all victims. ``ratings`` must be materialized and contain distinct pairs.

    Victims are initialized from ``initial_factors``, falling back to the constant vector for missing victims. If it
    is omitted, ``params.init`` is used. The state is checkpointed and yielded every few iterations and at the end,
    and is valid until the next one is requested. With ``keep_all``, every state is checkpointed and retained.
    """
    shards = _ShardedRatings(ratings, params, by)
    checkpoint_victims, checkpoint_subnets = (
        materialize if keep_all else make_loop_materializer(ratings.sparkSession)
        for _ in range(2)
    )
    checkpoint_interval = (
        1
        if keep_all or shards.has_split_subnets or shards.adds_up_grams
        else _ITERATIONS_PER_PLAN
    )
    victims = shards.start(initial_factors)
    with shards.pinned():
        for iteration in range(1, params.iterations + 1):
            split_subnets = (
                checkpoint_subnets(shards.refit_split_subnets(victims))
                if shards.has_split_subnets
                else None
            )
            previous_victims, victims = victims, shards.refit_victims(
                victims, split_subnets
            )
            # Align checkpoints to the second-to-last iteration, from which the final subnet vectors are computed.
            if (
                iteration == params.iterations
                or (params.iterations - 1 - iteration) % checkpoint_interval == 0
            ):
                victims = checkpoint_victims(victims)
                model = shards.model(previous_victims, split_subnets, victims)
                yield IterationState(
                    iteration, model, shards.gains(split_subnets, victims)
                )


def ridge_loss_curve(
    ratings: DataFrame, params: AlsParams, initial_factors: DataFrame | None = None
) -> DataFrame:
    """Return each day's ``rmse`` and ridge ``objective`` after every ``iteration``.

    With all-zero victim vectors, the objective would be the sum of squared scores plus the subnet penalty.
    Subtracting the victims' gains gives the actual value without recomputing predictions for every iteration.
    """
    if params.objective is not Objective.RIDGE:
        raise ValueError("the loss curve is defined for the ridge objective")
    gains_by_iteration = {
        state.iteration: state.gains
        for state in iterate(ratings, params, initial_factors, keep_all=True)
    }
    penalties = (
        (params.penalty * F.sum(f"{side}_squares")).alias(f"{side}_penalty")
        for side in ("victim", "subnet")
    )
    aggregations = (F.sum("gain").alias("gain"), *penalties)
    history = (
        union_with_labels("iteration", gains_by_iteration)
        .groupBy(*DAY_KEYS, "iteration")
        .agg(*aggregations)
    )
    daily_stats = ratings.groupBy(*DAY_KEYS).agg(
        count("*").alias("ratings"), F.sum(col("score") ** 2).alias("squares")
    )
    victim_loss = col("squares") - col("gain")
    squared_error = greatest(victim_loss - col("victim_penalty"), lit(0.0))
    return history.join(daily_stats, list(DAY_KEYS)).select(
        *DAY_KEYS,
        "iteration",
        sqrt(squared_error / col("ratings")).alias("rmse"),
        (victim_loss + col("subnet_penalty")).alias("objective"),
    )


class _ShardedRatings:
    """Sharded ratings and the ALS update steps that run on them.

    Shards with non-negative ids hold unsplit subnets, and those with negative ids hold parts of split subnets.
    Vectors and partial sums have one row for each ``shard`` in which their entity occurs.
    """

    def __init__(self, ratings: DataFrame, params: AlsParams, by: Sequence[str]):
        self._params = params
        self._by = list(by)
        self._keys = [*by, "shard"]
        self._kernel = ShardKernel(
            self._by,
            1 if params.init is Init.CONSTANT else params.rank,
            params.penalty,
            penalty_per_rating=params.objective is Objective.WEIGHTED,
            implicit=params.objective is Objective.IMPLICIT,
        )
        self._count, self._partitions = _choose_shard_and_partition_counts(
            ratings, by, self._kernel.rank
        )
        skewed_subnets = (
            find_skewed_keys(ratings, [*by, SUBNET]) if self._count > 1 else None
        )
        self.has_split_subnets = skewed_subnets is not None
        # An all-to-all exchange of partial Gram matrices is cheap only when there are few shards.
        self.adds_up_grams = self._kernel.implicit and self._count**2 > rows_per_shard(
            ratings.sparkSession
        )
        self._store_sums = make_loop_materializer(ratings.sparkSession)
        self._ratings = self._placed(
            ratings.select(*by, VICTIM, SUBNET, col("score").cast("double")),
            skewed_subnets,
        )
        kernel = self._kernel
        packed_schema = build_schema_ddl(self._ratings, self._keys, "ratings binary")
        grouped = self._ratings.groupBy(*self._keys)
        packed = materialize(
            grouped.applyInArrow(lambda table: kernel.pack(table), packed_schema)
        )
        self._packed = self._by_shard(packed).sortWithinPartitions(*self._keys)

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Cache the partitioned shards so that each iteration shuffles only vectors and partial sums."""
        try:
            self._packed.persist().count()
            yield
        finally:
            self._packed.unpersist()

    def start(self, initial_factors: DataFrame | None) -> DataFrame:
        """Return the initial victim vectors."""
        rank = self._params.rank
        victims = self._ratings.select(*self._keys, VICTIM).distinct()
        if initial_factors is not None:
            joined = victims.join(
                initial_factors, initial_factors.drop("features").columns, "left"
            )
            victims = joined.select(
                *victims.columns,
                coalesce("features", constant_vector(rank)).alias("features"),
            )
        elif self._params.init is Init.CONSTANT:
            victims = victims.withColumn("features", constant_vector(rank))
        else:
            victims = victims.withColumn(
                "features", seeded_vector(col(VICTIM), rank, self._params.seed)
            )
        if self._params.init is Init.CONSTANT:
            victims = victims.withColumn(
                "features", array(dot(col("features"), self._diagonal()))
            )
            rank = 1
        if not self._kernel.implicit:
            return victims.withColumn("gram", lit(None).cast("array<double>"))
        grams = compute_moments(
            self._once_each(victims, VICTIM), self._by, rank, target="0"
        )
        grams = grams.select(*self._by, array(*gram_columns(rank)).alias("gram"))
        return victims.unionByName(grams, allowMissingColumns=True)

    def refit_split_subnets(self, victims: DataFrame) -> DataFrame:
        """Solve for the split subnets' vectors, holding the victim vectors fixed."""
        return self._solve(self._sums_in_split_shards(victims, SUBNET), SUBNET)

    def refit_victims(
        self, victims: DataFrame, split_subnets: DataFrame | None
    ) -> DataFrame:
        """Return the updated victim vectors. Unsplit subnets are refitted in the same pass."""
        partial_sums = self._in_whole_shards(
            victims,
            self._kernel.victim_sums,
            self._schema(VICTIM, _PARTIAL_SUMS_SCHEMA),
        )
        if split_subnets is not None:
            partial_sums = partial_sums.unionByName(
                self._sums_in_split_shards(split_subnets, VICTIM)
            )
        return self._solve(partial_sums, VICTIM)

    def model(
        self,
        previous_victims: DataFrame,
        split_subnets: DataFrame | None,
        victims: DataFrame,
    ) -> FactorModel:
        """Build the model for the iteration that updated ``previous_victims`` to ``victims``.

        Unsplit subnets' vectors stay local to their shards during an iteration, so they are recomputed here.
        """
        subnets = self._in_whole_shards(
            previous_victims,
            self._kernel.subnet_vectors,
            self._schema(SUBNET, _VECTOR_SCHEMA),
        )
        subnets = subnets.select(*self._by, SUBNET, "features")
        if split_subnets is not None:
            subnets = subnets.unionByName(self._once_each(split_subnets, SUBNET))
        factors = [self._once_each(victims, VICTIM), subnets]
        if self._params.init is Init.CONSTANT:
            scaled_diagonal = transform(
                self._diagonal(), lambda component: component * col("features")[0]
            )
            factors = [
                vectors.withColumn("features", scaled_diagonal) for vectors in factors
            ]
        return FactorModel(*factors, self._params.rank, self._by)

    def gains(self, split_subnets: DataFrame | None, victims: DataFrame) -> DataFrame:
        """Build the ``gains`` DataFrame for an :class:`IterationState`."""
        gains = victims.selectExpr(
            *self._by, "gain", "squares AS victim_squares", "subnet_squares"
        )
        if split_subnets is None:
            return gains
        squared_norms = split_subnets.selectExpr(*self._by, "squares AS subnet_squares")
        return gains.unionByName(squared_norms, allowMissingColumns=True)

    def _placed(
        self, ratings: DataFrame, skewed_subnets: DataFrame | None
    ) -> DataFrame:
        """Assign a ``shard`` to each rating, splitting ``skewed_subnets`` across shards.

        An unsplit subnet is sharded by ``lead``, the MinHash of its victims. Subnets with similar victim sets tend
        to share a MinHash, so each victim appears in few shards. Skewed ``lead`` values are salted by subnet.
        """
        subnet_keys = [*self._by, SUBNET]
        unsplit, split = (
            (ratings, None)
            if skewed_subnets is None
            else split_by_keys(ratings, skewed_subnets, subnet_keys)
        )
        shard = self._hashed(SUBNET)
        if self._count >= _MIN_SHARDS_FOR_LEADS:
            unsplit = materialize(
                unsplit.withColumn(
                    "lead", F.min(F.hash(VICTIM)).over(window_by_keys(subnet_keys))
                )
            )
            joiner = SaltedJoiner(unsplit, [*self._by, "lead"], across=[SUBNET])
            unsplit = joiner.split(unsplit)
            shard = self._hashed(*joiner.join_keys)
        sharded = unsplit.select(*ratings.columns, shard.alias("shard"))
        return (
            sharded
            if split is None
            else sharded.unionByName(
                split.withColumn("shard", -1 - self._hashed(VICTIM))
            )
        )

    def _diagonal(self) -> Column:
        return array_repeat(lit(self._params.rank**-0.5), self._params.rank)

    def _in_whole_shards(
        self, victims: DataFrame, kernel: Callable, schema: str
    ) -> DataFrame:
        is_unsplit = col("shard") >= 0
        vectors = victims.select(*self._keys, VICTIM, "features", "gram")
        routed = self._routed(vectors, VICTIM, "shard", col("shard")).filter(is_unsplit)
        return apply_to_cogroups(
            self._packed.filter(is_unsplit),
            self._by_shard(routed),
            self._keys,
            kernel,
            schema,
        )

    def _sums_in_split_shards(self, vectors: DataFrame, side: str) -> DataFrame:
        is_split = col("shard") < 0
        fixed_side = OTHER_SIDE[side]
        kernel = partial(self._kernel.partial_sums, fixed_side=fixed_side, side=side)
        shards = self._packed.filter(is_split)
        schema = self._schema(side, _PARTIAL_SUMS_SCHEMA)
        partial_sums = apply_to_cogroups(
            shards, self._by_shard(vectors.filter(is_split)), self._keys, kernel, schema
        )
        grams = vectors.dropna(subset="gram").select(*self._by, "gram")
        return (
            partial_sums.unionByName(grams, allowMissingColumns=True)
            if self._kernel.implicit
            else partial_sums
        )

    def _solve(self, partial_sums: DataFrame, side: str) -> DataFrame:
        if self.adds_up_grams:
            partial_sums = self._store_sums(partial_sums)
        kernel = self._kernel
        grouped = self._routed(partial_sums, side, "group", self._hashed(side)).groupBy(
            *self._by, "group"
        )
        schema = self._schema(
            side,
            f"{_VECTOR_SCHEMA}, gain double, squares double, subnet_squares double",
        )
        return grouped.applyInArrow(
            lambda table: kernel.combine(table.drop_columns("group"), side), schema
        )

    def _routed(
        self, df: DataFrame, side: str, output_col: str, destination: Column
    ) -> DataFrame:
        """Route each entity's row to its destination, and replicate each model's Gram matrix to all destinations.

        Each shard contributes a partial Gram matrix. With many shards, ``df`` is materialized and the partial
        matrices are pre-aggregated.
        """
        if not self._kernel.implicit or self._count == 1:
            return df.withColumn(output_col, coalesce(destination, lit(0)))
        if not self.adds_up_grams:
            all_destinations = when(
                col(side).isNull(), sequence(lit(0), lit(self._count - 1))
            )
            return df.withColumn(
                output_col, explode(all_destinations.otherwise(array(destination)))
            )
        element_sums = (
            F.sum(col("gram")[i]) for i in range(triangle_size(self._kernel.rank))
        )
        grams = (
            df.filter(col(side).isNull())
            .groupBy(*self._by)
            .agg(array(*element_sums).alias("gram"))
        )
        replicated = grams.withColumn(output_col, explode_range(0, self._count - 1))
        return (
            df.dropna(subset=side)
            .withColumn(output_col, destination)
            .unionByName(replicated, allowMissingColumns=True)
        )

    def _once_each(self, vectors: DataFrame, side: str) -> DataFrame:
        grouped = vectors.filter(col(side).isNotNull()).groupBy(*self._by, side)
        return grouped.agg(first("features").alias("features"))

    def _by_shard(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._partitions, *self._keys)

    def _hashed(self, *columns: str) -> Column:
        return pmod(xxhash64(*columns), lit(self._count)).cast("int")

    def _schema(self, side: str, payload_ddl: str) -> str:
        return build_schema_ddl(
            self._ratings, [*self._keys, side], payload_ddl, "gram array<double>"
        )


def _choose_shard_and_partition_counts(
    ratings: DataFrame, by: Sequence[str], rank: int
) -> tuple[int, int]:
    """Return the number of shards per model and the number of partitions across all models.

    Uses the fewest shards for which each shard of the largest model fits in a task and all models together use the
    available cores. Each extra shard costs up to one row of partial sums and one vector per victim per iteration.
    """
    spark = ratings.sparkSession
    model_stats = ratings.groupBy(*by).agg(
        count("*").alias("ratings"), approx_count_distinct(VICTIM).alias("victims")
    )
    total_ratings, max_ratings, max_victims = model_stats.agg(
        F.sum("ratings"), F.max("ratings"), F.max("victims")
    ).first()
    if not total_ratings:
        return 1, 1
    capacity = ratings_per_shard(spark)
    victim_limit = max(1, _SUMS_PER_RATING * capacity // partial_sums_width(rank))
    if max_victims > victim_limit:
        capacity = min(capacity, victim_limit)
    num_partitions = choose_partition_count(spark, total_ratings)
    num_cores = min(spark.sparkContext.defaultParallelism, num_partitions)
    return (
        max(
            math.ceil(max_ratings / capacity),
            round(num_cores * max_ratings / total_ratings),
        ),
        num_partitions,
    )
