"""Iterative algorithms on the attack graph. State is materialized to shared storage between iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    when,
)

from foreblock.operators.keys import OTHER_SIDE, PAIR_KEYS, DAY_KEYS, SUBNET, VICTIM
from foreblock.operators.skew import salted_join, build_salted_joiners
from foreblock.sources.workspace import make_loop_materializer, materialize

_STEPS_PER_PLAN = 4


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``input_edges`` has endpoints ``a`` and ``b`` and must not contain self-loops. Large-star and small-star steps
    (Kiveris et al., 2014) turn every component into a star around its smallest node. They converge in about log n
    iterations even on a long chain, and never increase the edge count.
    """
    materialize_step = make_loop_materializer(input_edges.sparkSession)
    edges = materialize_step(
        input_edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("lower")
        )
    )
    while not _is_star_forest(edges):
        edges = materialize_step(_small_star(materialize_step(_large_star(edges))))
    roots = edges.select(col("lower").alias("node"), "lower").distinct()
    return edges.unionByName(roots).withColumnRenamed("lower", "component")


def subnet_threat_rank(
    records: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each subnet's degree (``victims``) and PageRank (``threat``) in the undirected attack graph.

    Ranks are initialized uniformly and updated synchronously. The graph is bipartite, so the final subnet ranks
    depend only on the victim ranks of the previous iteration, those on the subnet ranks before that, and so on.
    Only that half of the updates is computed.
    """
    edges = materialize(records.select(*PAIR_KEYS).distinct())
    joiners = build_salted_joiners(edges)
    num_nodes = edges.agg(count_distinct(VICTIM) + count_distinct(SUBNET)).first()[0]
    materialize_step = make_loop_materializer(records.sparkSession)

    # Ranks are scaled by the node count and normalized at the end.
    side = VICTIM if iterations % 2 else SUBNET
    ranks = edges.groupBy(side).agg(count("*").alias("degree"), lit(1.0).alias("value"))
    with joiners[VICTIM].pinned(edges) as join_on_victim, joiners[SUBNET].pinned(
        edges
    ) as join_on_subnet:
        edge_joins = {VICTIM: join_on_victim, SUBNET: join_on_subnet}
        for step in range(1, iterations + 1):
            contributions = ranks.select(
                side, (col("value") / col("degree")).alias("share")
            )
            incoming = edge_joins[side](contributions).groupBy(OTHER_SIDE[side])
            ranks = incoming.agg(
                count("*").alias("degree"),
                (1 - damping + damping * F.sum("share")).alias("value"),
            )
            side = OTHER_SIDE[side]
            if (iterations - step) % _STEPS_PER_PLAN == 0:
                ranks = materialize_step(ranks)
    return ranks.select(
        SUBNET,
        col("degree").alias("victims"),
        (col("value") / max(num_nodes, 1)).alias("threat"),
    )


def rating_core(ratings: DataFrame, minimum: int) -> DataFrame:
    """Return each day's k-core: the largest submatrix where every victim and subnet has at least ``minimum`` ratings.

    Dropping one entity can push others below the minimum, so the two sides are pruned alternately until convergence.
    """
    materialize_step = make_loop_materializer(ratings.sparkSession)
    core = materialize_step(ratings)
    joiners = build_salted_joiners(core, DAY_KEYS)
    side, row_count = SUBNET, None
    while True:
        below_minimum = (
            core.groupBy("target_day", side).count().filter(col("count") < minimum)
        )
        core = materialize_step(joiners[side].join(core, below_minimum, "left_anti"))
        previous_count = row_count
        row_count = core.count()
        if row_count == previous_count:
            return core.select(*ratings.columns)
        side = OTHER_SIDE[side]


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbor").alias("lowest"), count("*").alias("edges"))
    )
    return nodes.filter((col("lowest") < col("node")) & (col("edges") > 1)).isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("node", "lower")
        .union(edges.select("lower", "node"))
        .toDF("node", "neighbor")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("node").agg(F.min("lower")).toDF("lower", "lowest")
    joined = salted_join(edges, min_neighbors, ["lower"], across=["node"], how="left")
    return joined.select("node", coalesce("lowest", "lower").alias("lower")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    source_node = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    joined = salted_join(edges, min_neighbors, ["node"], across=["lower"])
    return joined.select(
        source_node.alias("node"), col("lowest").alias("lower")
    ).distinct()
