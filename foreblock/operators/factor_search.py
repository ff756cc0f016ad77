"""Find each victim's top-k subnets under a factor model without a full cross join.

Subnet vectors are sorted by norm and split into blocks (following Teflioudi, Gemulla and Mykytiuk, 2015). Every
victim is scored against the first block, and its k-th score there becomes its pruning threshold (``floor``). A dot
product is at most the product of the two norms, so later blocks are probed only if their largest norm could reach
that threshold, and only scores that reach it are kept. The results are exact.

Work is split into tiles, each with one block and a bounded number of victims. A tile emits only its top entries.

Long lists are far larger than their source vectors, so they are never shuffled or stored. Instead, their tiles only
identify the candidate subnets for each group of victims, and each group builds its lists lazily from those.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    cos,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nanvl,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from foreblock.functions.sequences import explode_range
from foreblock.functions.vectors import quantize_direction, dot, length
from foreblock.kernels.search import (
    Tile,
    best_in_tile,
    contenders_in_tile,
    build_tiles,
    overlap_of_tiles,
)
from foreblock.operators.factors import FactorModel
from foreblock.operators.ranking import with_row_number, blacklist_sort_order
from foreblock.operators.records import union_with_labels
from foreblock.operators.skew import (
    broadcast_if_small,
    salted_join,
    count_total_and_max_key_rows,
)
from foreblock.operators.tiles import apply_to_cogroups, build_schema_ddl
from foreblock.session import (
    run_concurrently,
    parallelism,
    rows_per_shard,
    vectors_per_block,
)
from foreblock.sources.workspace import checkpoint, materialize

LIST_ENTRIES = "entries array<struct<sort_key: double, subnet: string, score: double>>"

# A tile needs enough victims to amortize replicating its block, but its entries must fit in memory.
_MIN_VICTIMS_PER_TILE = 64
_MAX_VICTIMS_PER_TILE = 65_536
_SHARDS_OF_ENTRIES_PER_TILE = 4
# A group uses 12 bytes per entry and emits its lists in small batches.
_SHARDS_OF_ENTRIES_PER_GROUP = 32
_TILES_PER_CORE = 3
_MAX_SHUFFLED_LIST_LENGTH = 100
_SHORTLIST_PER_ENTRY = 4


def top_subnet_lists(
    victims: DataFrame,
    subnets: DataFrame,
    k: int,
    decimals: int | None = None,
    skip: DataFrame | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Return one row per victim with its top ``k`` ``entries``, sorted by dot product descending, then by subnet.

    Both inputs should be materialized. Each has a ``features`` column, and the remaining columns form its key.
    Victims are matched to subnets on their common key columns, such as ``target_day``. Pairs in ``skip`` are
    excluded. Each entry has ``subnet`` and ``score``. Scores are compared to ``decimals`` places, if given.
    If ``ordered`` is set, rows are globally sorted by model and then by victim.
    """
    return _Search(victims, subnets, k, decimals, skip).run(ordered)


def top_subnets(
    victims: DataFrame,
    subnets: DataFrame,
    k: int,
    decimals: int | None = None,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`top_subnet_lists` exploded to one row per entry, with its ``rank``."""
    return list_entries(top_subnet_lists(victims, subnets, k, decimals, skip))


def list_entries(lists: DataFrame) -> DataFrame:
    """Explode lists to one row per entry, with its ``rank`` and ``sort_score``, the score used for ranking."""
    list_keys = lists.drop("entries").columns
    rank = col("pos") + 1
    sort_score = 0.0 - col("col.sort_key")
    return lists.select(*list_keys, posexplode("entries")).select(
        *list_keys,
        rank.alias("rank"),
        "col.subnet",
        "col.score",
        sort_score.alias("sort_score"),
    )


def top_subnet_overlap(
    first: FactorModel, second: FactorModel, k: int, head: int, decimals: int | None
) -> DataFrame:
    """Compare two models' :func:`top_subnet_lists` for the same victims, within the task that builds both lists.

    Returns three counts per victim: ``entries`` in the second list, those ``shared`` with the first, and
    ``shared_in_head``, those in the top ``head`` of both.
    """
    search_factories = (
        partial(_Search, model.victims, model.subnets, k, decimals, None)
        for model in (first, second)
    )
    first_search, second_search = run_concurrently(
        first.victims.sparkSession, *search_factories
    )
    keys = first.victims.drop("features").columns
    schema = build_schema_ddl(
        first.victims, keys, "entries bigint, shared bigint, shared_in_head bigint"
    )
    return first_search.in_groups(
        partial(overlap_of_tiles, keys=keys, head=head), schema, second_search
    )


def shortlisted_top_subnets(
    victims: DataFrame, subnets: DataFrame, k: int, decimals: int, resolution: int = 2
) -> DataFrame:
    """Compute :func:`top_subnets` with rounded scores for a single model, pruning by both direction and norm.

    Victims are bucketed by direction on a grid with ``resolution`` steps per half axis, and each cell runs one search
    for a shortlist. A victim's k-th score on that shortlist is its pruning threshold, and only subnet blocks that
    could reach the threshold are probed. A poor shortlist causes extra probes but never drops an entry.
    """
    bucketed = victims.withColumn(
        "cell", quantize_direction(col("features"), resolution)
    )
    cells = (
        bucketed.select("cell")
        .distinct()
        .withColumn("features", col("cell").cast("array<double>"))
    )
    candidates = top_subnets(
        materialize(cells), subnets, _SHORTLIST_PER_ENTRY * k
    ).join(subnets, "subnet")
    shortlists = candidates.groupBy("cell").agg(
        collect_list("features").alias("shortlist")
    )
    scores = sort_array(
        transform("shortlist", lambda vector: dot(col("features"), vector)), asc=False
    )
    threshold = coalesce(get(scores, k - 1) - 10.0**-decimals, lit(-math.inf)).alias(
        "floor"
    )
    queries = salted_join(bucketed, shortlists, ["cell"], across=["victim_id"]).select(
        *victims.columns, threshold
    )
    lists = _ConeSearch(victims, subnets, k, decimals, skip=None).run_above(queries)
    return list_entries(lists).drop("score").withColumnRenamed("sort_score", "score")


def top_k_entries(entries: Column, k: int) -> Column:
    """Return the top ``k`` elements of an array of list entries, in rank order."""
    return F.slice(sort_array(entries), 1, k).alias("entries")


class _Search:
    """State and execution logic for a single :func:`top_subnet_lists` call."""

    def __init__(
        self,
        victims: DataFrame,
        subnets: DataFrame,
        k: int,
        decimals: int | None,
        skip: DataFrame | None,
    ):
        if k < 1:
            raise ValueError(f"the list length must be at least 1, got {k}")
        self._spark = victims.sparkSession
        self._victims = victims
        self._k = k
        self._decimals = decimals
        self._victim_keys = victims.drop("features").columns
        self._model_keys = subnets.drop("subnet", "features").columns
        self._own_keys = victims.drop("features", *self._model_keys).columns
        self._victim_count, self._most_victims = count_total_and_max_key_rows(
            victims, self._model_keys
        )
        self._block_size = vectors_per_block(self._spark, k)
        _, self._most_subnets = count_total_and_max_key_rows(subnets, self._model_keys)
        self._has_one_block = self._most_subnets <= self._block_size
        self._blocks = self._cut_into_blocks(subnets)
        self._skip_lists = None if skip is None else self._skip_lists_per_block(skip)

    def run(self, ordered: bool) -> DataFrame:
        too_long_to_merge = (
            self._k > _MAX_SHUFFLED_LIST_LENGTH and not self._has_one_block
        )
        if self._skip_lists is None and (ordered or too_long_to_merge):
            schema = build_schema_ddl(self._victims, self._victim_keys, LIST_ENTRIES)
            return self.in_groups(partial(Tile.lists, keys=self._victim_keys), schema)

        victims_per_tile = self._victims_per_tile()
        lists = self._search(*self._first_visits(self._victims, victims_per_tile))
        if not self._has_one_block:
            initial_lists = checkpoint(lists)
            thresholds = initial_lists.select(
                *self._victim_keys,
                (-get("entries", self._k - 1)["sort_key"]).alias("floor"),
            )
            queries = self._victims.join(thresholds, self._victim_keys, "left").fillna(
                {"floor": -math.inf}
            )
            lists = self._merged(
                initial_lists.unionByName(
                    self._visit(self._further_visits(queries), victims_per_tile)
                )
            )
        return lists.orderBy(*self._model_keys, *self._own_keys) if ordered else lists

    def in_groups(
        self, kernel: Callable[..., Iterable[pa.Table]], schema: str, *others: "_Search"
    ) -> DataFrame:
        """Call ``kernel`` on each group of consecutive victims, in order, passing a :class:`Tile` with its lists.

        Each search in ``others`` must cover the same victims and contributes one additional tile.
        """
        k = self._k
        decimals = self._decimals
        batch_size = _SHARDS_OF_ENTRIES_PER_TILE * rows_per_shard(self._spark)

        def process_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if tiles := build_tiles(batches, k, decimals, batch_size):
                for table in kernel(*tiles):
                    yield from table.to_batches()

        group_size = self._victims_per_tile(_SHARDS_OF_ENTRIES_PER_GROUP)
        group_keys = [*self._model_keys, "group"]
        group_dfs = run_concurrently(
            self._spark,
            *(partial(search.groups, group_size) for search in (self, *others)),
        )
        # Use more range partitions than groups so that few groups share a task.
        num_partitions = 2 * math.ceil(self._victim_count / group_size) + 1
        df = union_with_labels("search", dict(enumerate(group_dfs))).repartitionByRange(
            num_partitions, *group_keys
        )
        return (
            df.sortWithinPartitions(*group_keys, isnull("floor"))
            .groupBy(*group_keys)
            .applyInArrow(process_group, schema)
        )

    def groups(self, group_size: int) -> DataFrame:
        """Return victims in groups of ``group_size`` (``floor`` set) and their candidate subnets (``floor`` null)."""
        numbered = with_row_number(
            self._victims, self._model_keys, list(map(asc, self._own_keys)), "position"
        )
        victims = materialize(
            numbered.withColumn("group", floor((col("position") - 1) / group_size))
        )
        if self._has_one_block:
            group_ids = explode_range(0, (self._most_victims - 1) // group_size)
            replicas = self._blocks.drop("block").withColumn("group", group_ids)
            return victims.withColumn("floor", lit(-math.inf)).unionByName(
                replicas, allowMissingColumns=True
            )

        kernel = partial(
            contenders_in_tile,
            model_keys=self._model_keys,
            k=self._k,
            decimals=self._decimals,
        )
        schema = build_schema_ddl(
            victims, victims.columns, "floor double", "subnet string"
        )
        find_candidates = partial(
            self._in_tiles, together=col("group"), kernel=kernel, schema=schema
        )
        first_pass = materialize(
            find_candidates(
                *self._first_visits(victims, self._victims_to_fill_cluster())
            )
        )
        probes = self._further_visits(
            first_pass.filter(isnotnull("floor")).drop("subnet")
        )
        second_pass = find_candidates(
            *self._with_shards(probes, self._victims_to_fill_cluster())
        )
        return first_pass.unionByName(materialize(second_pass.filter(isnull("floor"))))

    def _first_visits(
        self, victims: DataFrame, victims_per_tile: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return one probe of the first block per victim, along with that block."""
        num_shards = lit(max(1, math.ceil(self._most_victims / victims_per_tile)))
        probes = victims.withColumns(
            {"block": lit(0), "floor": lit(-math.inf), "shards": num_shards}
        )
        return probes, self._blocks.filter(col("block") == 0).withColumn(
            "shards", num_shards
        )

    def _visit(self, probes: DataFrame, victims_per_tile: int) -> DataFrame:
        return self._search(*self._with_shards(probes, victims_per_tile))

    def _with_shards(
        self, probes: DataFrame, victims_per_tile: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the probes and their blocks, with a ``shards`` count sized to each block's number of probes."""
        probes = materialize(probes)
        block_keys = [*self._model_keys, "block"]
        shard_counts = broadcast_if_small(
            probes.groupBy(*block_keys).agg(
                ceil(count("*") / victims_per_tile).alias("shards")
            )
        )
        return probes.join(shard_counts, block_keys), self._blocks.join(
            shard_counts, block_keys
        )

    def _merged(self, block_lists: DataFrame) -> DataFrame:
        # Each block contributes at most k entries per victim: one per 64 subnets at the default block size.
        return block_lists.groupBy(*self._victim_keys).agg(
            top_k_entries(flatten(collect_list("entries")), self._k)
        )

    def _victims_per_tile(
        self, num_entry_shards: int = _SHARDS_OF_ENTRIES_PER_TILE
    ) -> int:
        max_victims_in_memory = max(
            1, num_entry_shards * rows_per_shard(self._spark) // self._k
        )
        return min(self._victims_to_fill_cluster(), max_victims_in_memory)

    def _victims_to_fill_cluster(self) -> int:
        num_tiles = _TILES_PER_CORE * self._spark.sparkContext.defaultParallelism
        return min(
            max(_MIN_VICTIMS_PER_TILE, self._victim_count // num_tiles),
            _MAX_VICTIMS_PER_TILE,
        )

    def _cut_into_blocks(self, subnets: DataFrame) -> DataFrame:
        """Assign each vector a ``block`` by binary search. Only subnet names and norms are sorted, not the vectors."""
        if self._has_one_block:
            return subnets.withColumn("block", lit(0))
        with_norms = subnets.withColumns(
            {"length": length(col("features")), "block": lit(0)}
        )
        negated_norm = (-nanvl("length", lit(math.inf))).alias("shortness")
        sort_keys_df = with_norms.select(*self._model_keys, negated_norm, "subnet")
        boundaries = (
            with_row_number(
                sort_keys_df, self._model_keys, [asc("shortness"), asc("subnet")]
            )
            .filter((col("rank") - 1) % self._block_size == 0)
            .groupBy(*self._model_keys, lit(0).alias("block"))
            .agg(
                sort_array(collect_list(struct("shortness", "subnet"))).alias("starts")
            )
        )
        assigned = with_norms.join(
            broadcast_if_small(boundaries, max_rows=1000), [*self._model_keys, "block"]
        )
        for bit in reversed(
            range((self._most_subnets // self._block_size).bit_length())
        ):
            candidate_block = col("block") + (1 << bit)
            can_advance = get("starts", candidate_block) <= struct(
                negated_norm, "subnet"
            )
            assigned = assigned.withColumn(
                "block", when(can_advance, candidate_block).otherwise(col("block"))
            )
        return materialize(assigned.drop("starts"))

    def _skip_lists_per_block(self, skip: DataFrame) -> DataFrame:
        """Collect each victim's excluded subnets per block, which bounds each array by the block size."""
        pairs = skip.select(*self._victim_keys, "subnet")
        join_keys = [*self._model_keys, "subnet"]
        assigned = salted_join(
            pairs,
            self._blocks.select(*join_keys, "block"),
            join_keys,
            across=self._victim_keys,
        )
        return assigned.groupBy(*self._victim_keys, "block").agg(
            collect_set("subnet").alias("skip")
        )

    def _further_visits(self, queries: DataFrame) -> DataFrame:
        """Return one probe per victim and remaining block that could hold a score at or above its ``floor``."""
        max_norms = (
            self._blocks.groupBy(*self._model_keys, "block")
            .agg(F.max("length").alias("length"))
            .groupBy(*self._model_keys, lit(0).alias("block"))
            .agg(collect_list("length").alias("longest"))
        )
        # Allow for floating-point error and for scores that reach the threshold only after rounding.
        tolerance = 0.0 if self._decimals is None else 10.0**-self._decimals
        victim_norm = col("length") * (1 + 1e-9)
        min_score = col("floor") - tolerance
        num_candidate_blocks = size(
            F.filter("longest", lambda max_norm: max_norm * victim_norm >= min_score)
        )
        return (
            queries.withColumns({"block": lit(0), "length": length(col("features"))})
            .join(
                broadcast_if_small(max_norms, max_rows=1000),
                [*self._model_keys, "block"],
            )
            .select(
                *queries.columns,
                explode_range(1, num_candidate_blocks - 1).alias("block"),
            )
        )

    def _search(self, probes: DataFrame, blocks: DataFrame) -> DataFrame:
        """Return the top entries for each (victim, block) probe."""
        keys = self._victim_keys
        if self._skip_lists is not None:
            probes = probes.join(self._skip_lists, [*keys, "block"], "left")
        kernel = partial(best_in_tile, keys=keys, k=self._k, decimals=self._decimals)
        return self._in_tiles(
            probes,
            blocks,
            xxhash64(*keys),
            kernel,
            build_schema_ddl(self._victims, keys, LIST_ENTRIES),
        )

    def _in_tiles(
        self,
        probes: DataFrame,
        blocks: DataFrame,
        together: Column,
        kernel: Callable,
        schema: str,
    ) -> DataFrame:
        """Shard each block's probes by ``together``, replicate the block to every shard, and apply ``kernel``."""
        num_shards = col("shards").cast("bigint")
        block_keys = [*self._model_keys, "block"]
        sharded_probes = probes.withColumn("shard", pmod(together, num_shards)).drop(
            "shards"
        )
        replicas = blocks.select(
            *block_keys,
            "subnet",
            "features",
            explode_range(0, num_shards - 1).alias("shard"),
        )
        # Tiles are small but compute-heavy, so set the partition count explicitly to stop Spark coalescing by size.
        tile_keys = [*block_keys, "shard"]
        sides = (
            side.repartition(parallelism(self._spark), *tile_keys)
            for side in (sharded_probes, replicas)
        )
        return apply_to_cogroups(*sides, tile_keys, kernel, schema)


class _ConeSearch(_Search):
    """Single-model search for victims with a precomputed ``floor``. Each block's vectors lie in a narrow cone."""

    def run_above(self, queries: DataFrame) -> DataFrame:
        return self._merged(
            self._visit(self._visits(queries), self._victims_per_tile())
        )

    def _visits(self, queries: DataFrame) -> DataFrame:
        """Return one probe per victim and block whose score upper bound reaches the victim's ``floor``.

        The bound is the score of a vector with the block's largest norm at the cone's nearest edge.
        """
        bounds = (F.max(name).alias(name) for name in ("axis", "angle", "length"))
        cones = self._blocks.groupBy("block").agg(*bounds)
        cone_index = cones.groupBy(lit(0).alias("block")).agg(
            collect_list(struct(*cones.columns)).alias("cones")
        )

        def can_reach_threshold(cone: Column) -> Column:
            angle_to_edge = (
                _angle_to_axis(dot(col("features"), cone["axis"]), col("length"))
                - cone["angle"]
            )
            cosine = greatest(cos(greatest(angle_to_edge, lit(0))), lit(0))
            # Allow for numerical error in acos and for scores that reach the threshold only after rounding.
            return col("length") * cone["length"] * (
                cosine + 1e-6
            ) + 10.0**-self._decimals >= col("floor")

        return (
            queries.withColumns({"block": lit(0), "length": length(col("features"))})
            .join(broadcast_if_small(cone_index), "block")
            .select(
                *queries.columns,
                explode(F.filter("cones", can_reach_threshold)["block"]).alias("block"),
            )
        )

    def _cut_into_blocks(self, subnets: DataFrame) -> DataFrame:
        """Sample axes from the vectors, assign each vector to its nearest axis, and split large clusters by norm.

        Using on the order of sqrt(n) axes for n subnets balances the cost of testing cones and scoring a few of them.
        """
        with_norms = subnets.withColumn("length", length(col("features")))
        unit_vector = transform(
            "features", lambda x: coalesce(try_divide(x, "length"), lit(0.0))
        ).alias("features")
        sampled = with_norms.orderBy(xxhash64("subnet"), "subnet").limit(
            1 + math.isqrt(self._most_subnets) // 2
        )
        axes = materialize(sampled.select("subnet", unit_vector))
        nearest = top_subnets(
            subnets.withColumnRenamed("subnet", "member"), axes, 1
        ).join(broadcast(axes), "subnet")
        assigned = nearest.selectExpr(
            "member AS subnet", "subnet AS cone", "features AS axis", "score"
        )
        ranked = with_row_number(
            with_norms.join(assigned, "subnet"),
            ["cone"],
            blacklist_sort_order("length"),
        )
        block_id = concat_ws(" ", floor((col("rank") - 1) / self._block_size), "cone")
        return materialize(
            ranked.withColumns(
                {
                    "block": block_id,
                    "angle": _angle_to_axis(col("score"), col("length")),
                }
            )
        )


def _angle_to_axis(projection: Column, norm: Column) -> Column:
    """Return the angle between a vector and an axis, or 0 for a zero vector."""
    return acos(greatest(least(try_divide(projection, norm), lit(1.0)), lit(-1.0)))
