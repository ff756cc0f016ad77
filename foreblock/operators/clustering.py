"""Cluster victims by their factor vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, desc, lit, sqrt, when

from foreblock.functions.vectors import squared_distance
from foreblock.sources.workspace import materialize


def cluster_victims(
    victims: DataFrame, rank: int, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster victims with k-means, returning each victim's ``cluster_id`` and ``distance`` to the centroid.

    Each cluster is identified by its minimum victim id. There are fewer than ``num_clusters`` clusters only if there
    are fewer distinct vectors.
    """
    assignments = victims.withColumn("cluster", lit(0))
    if num_clusters > 1 and not victims.isEmpty():
        points = victims.withColumn("point", array_to_vector("features"))
        model = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=30,
            featuresCol="point",
            predictionCol="cluster",
        ).fit(points)
        assignments = _fill_empty_clusters(
            materialize(model.transform(points).drop("point")), rank, num_clusters
        )
    return _with_centroid_distance(assignments, rank).select(
        "victim_id", "cluster_id", "distance"
    )


def _fill_empty_clusters(
    assignments: DataFrame, rank: int, num_clusters: int
) -> DataFrame:
    """Fill each cluster that k-means left empty by reassigning the vector farthest from its centroid.

    Vectors are taken only from clusters with more than one distinct vector.
    """
    nonempty_clusters = {
        row.cluster for row in assignments.select("cluster").distinct().collect()
    }
    for empty_cluster in sorted(set(range(num_clusters)) - nonempty_clusters):
        splittable_flags = assignments.groupBy("cluster").agg(
            (F.min("features") != F.max("features")).alias("varied")
        )
        candidates = (
            _with_centroid_distance(assignments, rank)
            .join(broadcast(splittable_flags), "cluster")
            .filter("varied")
        )
        farthest = candidates.orderBy(desc("distance"), "victim_id").first()
        if farthest is None:
            break
        should_reassign = col("features") == lit(farthest.features)
        assignments = assignments.withColumn(
            "cluster", when(should_reassign, empty_cluster).otherwise(col("cluster"))
        )
    return assignments


def _with_centroid_distance(assignments: DataFrame, rank: int) -> DataFrame:
    mean = array(*(avg(col("features")[i]) for i in range(rank)))
    # One row per cluster, so small enough to broadcast.
    centroids = assignments.groupBy("cluster").agg(
        F.min("victim_id").alias("cluster_id"), mean.alias("mean")
    )
    distance = sqrt(squared_distance(col("features"), col("mean")))
    return assignments.join(broadcast(centroids), "cluster").withColumn(
        "distance", distance
    )
