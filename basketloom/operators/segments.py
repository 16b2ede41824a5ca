"""Customer segmentation by preference, using k-means over user vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.functions import vectors

_MAX_ITERATIONS = 100
# Fitting converges once no centroid moves by more than this fraction of the vectors' overall standard deviation.
_TOLERANCE = 0.005


def _with_distances(clustered: DataFrame, rank: int) -> tuple[DataFrame, int]:
    """Number clusters by their lowest id and add each vector's distance to its centroid; also return the cluster count."""
    mean_sql = ", ".join(f"avg(features[{i}])" for i in range(rank))
    centroids = clustered.groupBy("cluster").agg(
        F.expr("min(id) AS first_id"), F.expr(f"array({mean_sql}) AS mean")
    )
    table = centroids.toArrow().sort_by("first_id")
    segments = clustered.sparkSession.createDataFrame(
        table.append_column("segment", [range(table.num_rows)])
    )
    joined = clustered.join(F.broadcast(segments), "cluster")
    return (
        joined.withColumn("distance", vectors.distance("features", "mean")),
        table.num_rows,
    )


def _find_farthest_vector(distances: DataFrame) -> list[float] | None:
    """Return the vector farthest from its centroid among clusters with multiple distinct vectors, or None."""
    farthest = distances.groupBy("cluster").agg(
        F.expr("min(features) != max(features) AS mixed"),
        F.expr("max(struct(distance, features)) AS far"),
    )
    return farthest.filter("mixed").selectExpr("max(far).features").first()[0]


def segment_vectors(
    factors: DataFrame, rank: int, segments: int = 8, seed: int = 42
) -> DataFrame:
    """Cluster vectors and return (id, segment, distance to centroid), with segments numbered by their lowest id.

    Fewer than `segments` segments are returned only if there are fewer distinct vectors than that.
    """
    points = materialize(factors).withColumn("point", array_to_vector("features"))
    variance = points.selectExpr(
        " + ".join(f"var_pop(features[{i}])" for i in range(rank))
    ).first()[0]
    if not variance:
        return points.selectExpr("id", "0 AS segment", "0D AS distance")

    k_means = KMeans(
        featuresCol="point",
        predictionCol="cluster",
        k=segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE * variance**0.5,
    )
    clustered = k_means.fit(points).transform(points)
    distances, num_clusters = _with_distances(clustered, rank)
    # K-means can leave a cluster empty. If so, move an outlier and its duplicates into a new segment.
    while num_clusters < segments and (outlier := _find_farthest_vector(distances)):
        is_outlier = F.col("features") == F.lit(outlier)
        clustered = clustered.withColumn(
            "cluster",
            F.when(is_outlier, segments + num_clusters).otherwise(F.col("cluster")),
        )
        distances, num_clusters = _with_distances(clustered, rank)
    return distances.selectExpr("id", "CAST(segment AS int) AS segment", "distance")
