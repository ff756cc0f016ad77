"""Exact Jaccard similarity self-join of document shingle sets, using R-trees of count vectors.

Shingles are hashed into groups, and each set is represented by its vector of per-group counts. An R-tree of these
vectors bounds overlaps by the sum of element-wise minima, and the remaining candidate pairs are verified against
their shingles.

A single tree for the whole corpus would prune poorly and would not fit in one task. Sets are therefore first
assigned to *cells* using their rarest shingles as blocking keys, so that any two similar sets share a cell. Each
cell gets its own tree, and cells too large for one task are split into *tiles*.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from foreblock.functions.sequences import explode_range
from foreblock.llm.documents import drop_null_ids, deduplicate_by_id, unnest_metadata
from foreblock.llm.exchange import BYTES_PER_WORD, settled, map_with_key_counts
from foreblock.llm.kernels.count_tree import (
    LINKS_SCHEMA,
    MERGES_SCHEMA,
    all_links,
    merges,
)
from foreblock.llm.kernels.shingles import (
    SHINGLE_SETS_SCHEMA,
    describe_sets,
    shingle_keys,
)
from foreblock.llm.sizing import SizingConfig, estimate_num_groups
from foreblock.operators.graphs import connected_components
from foreblock.operators.skew import broadcast_if_small, salted_join
from foreblock.session import parallelism

SHINGLE_WORDS = 5
MIN_PERCENT = 75

_SIZE_BUCKETS_PER_DOUBLING = 32


class JaccardJoin:
    """Self-join that matches documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Each set holds a document's distinct ``width``-word shingles as 64-bit hashes. Words are split on ASCII
    whitespace, with A to Z lowercased. Text shorter than ``width`` words forms one shingle; null or blank text has
    none and matches nothing. Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text, and
    rows with a null id are excluded. Empty input produces empty results.

    Documents with identical sets are exact duplicates. Only their representative, the smallest ``doc_id``, is joined.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        percent: int = MIN_PERCENT,
        sizing: SizingConfig = SizingConfig(),
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the similarity is above 0 and at most 100 percent"
            )
        self._percent, self._sizing = percent, sizing
        deduplicated_df = drop_null_ids(
            deduplicate_by_id(docs.select("doc_id", "text"))
        )
        extract_keys = partial(shingle_keys, width)
        build_sets = partial(describe_sets, width, percent)
        self._sets = map_with_key_counts(
            deduplicated_df,
            extract_keys,
            build_sets,
            SHINGLE_SETS_SCHEMA,
            BYTES_PER_WORD,
            sizing,
        )

        digests = self._sets.select("doc_id", "digest").filter(
            col("digest").isNotNull()
        )
        representatives = digests.groupBy("digest").agg(F.min("doc_id").alias("other"))
        joined_df = salted_join(digests, representatives, ["digest"], across=["doc_id"])
        self._copies = settled(
            joined_df.filter(col("doc_id") != col("other")).select("doc_id", "other")
        )
        cell_assignments = self._sets.select(
            "doc_id", "n_shingles", "commonness", inline("cells")
        )
        self._members = settled(
            cell_assignments.join(self._copies, "doc_id", "left_anti")
        )

    def copies(self) -> DataFrame:
        """Return each ``doc_id`` whose set duplicates an earlier document's, with its ``representative_id``."""
        return self._copies.withColumnRenamed("other", "representative_id")

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets as ``doc_id``, the smaller ``other_id`` and ``jaccard``.

        The pair count is quadratic in the size of a near-duplicate cluster. :meth:`components` avoids listing them.
        """
        tiles = self._in_tiles(self._members.withColumn("pending", lit(True)))
        return (
            self._join(tiles, all_links, LINKS_SCHEMA)
            .distinct()
            .withColumnRenamed("other", "other_id")
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component."""
        edges = self._connecting_edges().unionByName(self._copies).toDF("a", "b")
        component_ids = connected_components(edges).toDF("doc_id", "component_id")
        documents = self._sets.select("doc_id", "n_shingles").join(
            component_ids, "doc_id", "left"
        )
        return documents.withColumn("component_id", coalesce("component_id", "doc_id"))

    def _connecting_edges(self) -> DataFrame:
        """Return edges that form the same connected components as :meth:`links`.

        Large cells are partitioned, and the cell's most typical set (the pivot) is replicated to every partition.
        Sets connected to the pivot within their partition need not be compared with each other; only the remaining
        sets are compared with the rest of the cell. This takes linear time for near duplicates of a single text.
        """
        pivot = max_by("doc_id", struct("commonness", "doc_id")).alias("pivot")
        cells = self._members.groupBy("cell").agg(
            self._parts(self._sizing.cell_sets).alias("parts"), pivot
        )
        oversized_cells = broadcast_if_small(cells.filter(col("parts") > 1))

        is_pivot = col("doc_id").eqNullSafe(col("pivot"))
        hash_partition = array(coalesce(pmod(xxhash64("doc_id"), col("parts")), lit(0)))
        partitioned_df = self._members.join(oversized_cells, "cell", "left").select(
            "cell",
            explode(
                when(is_pivot, sequence(lit(0), col("parts") - 1)).otherwise(
                    hash_partition
                )
            ).alias("tile"),
            "doc_id",
            "n_shingles",
            (col("indexed") | is_pivot).alias("indexed"),
            lit(True).alias("probing"),
            col("doc_id").alias("label"),
            coalesce("pivot", "cell").alias("pivot"),
        )
        edges = self._join(partitioned_df, merges, MERGES_SCHEMA)
        if not oversized_cells.isEmpty():
            members = self._members.join(oversized_cells, "cell").join(
                edges, ["cell", "doc_id"], "left"
            )
            is_pending = ~is_pivot & ~col("other").eqNullSafe(col("pivot"))
            labelled_df = members.withColumns(
                {"pending": is_pending, "label": coalesce("other", "doc_id")}
            )
            tiles = self._in_tiles(settled(labelled_df.drop("other", "parts")))
            edges = edges.unionByName(self._join(tiles, merges, MERGES_SCHEMA))
        return edges.drop("cell").distinct()

    def _in_tiles(self, members: DataFrame) -> DataFrame:
        """Replicate members across tiles so that every candidate pair with a ``pending`` member shares a tile.

        The probe and index sides of each grid are hash-partitioned, and a tile pairs one partition from each side.
        Larger partitions reduce replication, so they are as large as possible while leaving a tile for every task.
        """
        sides = self._in_grids(members)
        grid_keys = ["cell", "size_class", "of_pending"]
        is_probe = col("probing")
        pair_counts = sides.groupBy(*grid_keys).agg(
            (count_if(is_probe).cast("double") * count_if(~is_probe)).alias("pairs")
        )
        pairs_per_task = (
            pair_counts.agg(F.sum("pairs")).first()[0] or 0
        ) / parallelism(members.sparkSession)
        tile_width = min(
            self._sizing.tile_sets,
            max(self._sizing.cell_sets, int(pairs_per_task**0.5)),
        )
        shape = self._parts(tile_width, is_probe).alias("rows"), self._parts(
            tile_width, ~is_probe
        ).alias("columns")
        grids = (
            sides.groupBy(*grid_keys).agg(*shape).filter(least("rows", "columns") > 0)
        )

        partition_id = pmod(xxhash64("doc_id"), expr("if(probing, rows, columns)"))
        other_partition_id = col("partner")
        tile_coords = when(is_probe, array(partition_id, other_partition_id)).otherwise(
            array(other_partition_id, partition_id)
        )
        return (
            sides.join(broadcast_if_small(grids), grid_keys)
            .withColumn(
                "partner", explode_range(0, expr("if(probing, columns, rows)") - 1)
            )
            .withColumns(
                {"tile": xxhash64(*grid_keys, tile_coords), "indexed": ~is_probe}
            )
            .select(
                *members.drop("pending", "commonness", "remaining").columns,
                "probing",
                "tile"
            )
        )

    def _in_grids(self, members: DataFrame) -> DataFrame:
        """Expand members into probe and index rows, keyed by the size bucket of the smaller (indexed) set.

        A set with many rare shingles can match only much smaller sets. Documents that share a template, and heavily
        edited duplicates, therefore probe empty buckets and never become candidate pairs.
        """
        size, percent = col("n_shingles"), self._percent
        min_size = ceil(size * percent / 100)
        max_size = least(
            size, floor(col("remaining") * (100 + percent) / percent) - size
        )
        probe_df = members.withColumn(
            "size_class", explode_range(_size_bucket(min_size), _size_bucket(max_size))
        )
        probe_df = probe_df.withColumns(
            {"of_pending": col("pending"), "probing": lit(True)}
        )
        probe_pending_flags = explode(
            when(col("pending"), lit([True, False])).otherwise(lit([True]))
        )
        index_df = members.filter("indexed").withColumns(
            {"size_class": _size_bucket(size), "probing": lit(False)}
        )
        return probe_df.unionByName(
            index_df.withColumn("of_pending", probe_pending_flags)
        )

    def _parts(self, max_sets: int, condition: Column | None = None) -> Column:
        """Compute the partition count that keeps members matching ``condition`` within the set and shingle limits."""
        weight = greatest(
            col("n_shingles"), lit(self._sizing.tile_shingles // max_sets), lit(1)
        )
        total_weight = F.sum(
            weight if condition is None else when(condition, weight).otherwise(0)
        )
        return ceil(total_weight / self._sizing.tile_shingles)

    def _join(
        self, tiles: DataFrame, kernel: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Join members to their shingles and run ``kernel`` on batches of whole tiles."""
        spark, percent = tiles.sparkSession, self._percent
        num_batches = estimate_num_groups(
            spark,
            tiles.agg(F.sum("n_shingles")).first()[0] or 0,
            self._sizing.tile_shingles,
        )
        shingles = self._sets.filter(F.size("cells") > 0).select("doc_id", "shared")
        batch_id = pmod(xxhash64("cell", "tile"), lit(num_batches))
        members = tiles.join(shingles, "doc_id").withColumn("batch", batch_id)
        grouped = members.repartition(
            min(num_batches, parallelism(spark)), "batch"
        ).groupBy("batch")
        return settled(
            grouped.applyInArrow(lambda batch: kernel(percent, batch), schema)
        )


def without_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Drop near duplicates, keeping the smallest ``doc_id`` in each :class:`JaccardJoin` component.

    All columns are preserved. Rows that share an id are deduplicated to the one with the lexicographically greatest
    text. Rows with a null id or no words are never dropped as near duplicates.
    """
    deduplicated_df = deduplicate_by_id(docs)
    components = JaccardJoin(deduplicated_df, width, percent, sizing).components()
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return unnest_metadata(
        deduplicated_df.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti"),
        docs,
    )


def _size_bucket(size: Column) -> Column:
    return floor(_SIZE_BUCKETS_PER_DOUBLING * log2(size))
