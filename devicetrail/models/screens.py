"""Screen size clustering, used to choose breakpoints for layouts and video renditions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    desc,
    element_at,
    lit,
)

from devicetrail.functions.capabilities import RESOLUTION_CAPABILITIES
from devicetrail.plans.scratch import materialize

Centroid = tuple[float, float]


def cluster_screens(
    records: DataFrame, k: int = 5, max_iterations: int = 20
) -> DataFrame:
    """Cluster the screen sizes of typed capability records with Lloyd's k-means.

    Centroids are initialized to the ``k`` most frequent sizes, so the result is deterministic;
    Spark's built-in k-means does not accept initial centroids. Iterations run on the distinct
    sizes, weighted by their ``record_count``.
    """
    height, width = map(col, RESOLUTION_CAPABILITIES)
    sizes = materialize(
        records.filter((height > 0) & (width > 0))
        .groupBy(height, width)
        .agg(F.count("*").alias("record_count"))
    )
    top_sizes = sizes.orderBy(desc("record_count"), height, width).take(k)
    centroids = new_centroids = [
        (float(size[0]), float(size[1])) for size in top_sizes
    ] or [(0.0, 0.0)]
    for _ in range(max_iterations):
        centroids, new_centroids = new_centroids, _update_centroids(
            sizes, new_centroids
        )
        if new_centroids == centroids:
            break

    heights, widths = (lit(list(axis)) for axis in zip(*new_centroids, strict=True))
    return sizes.withColumn("cluster_no", _nearest_centroid(centroids)).withColumns(
        {
            "centre_height": element_at(heights, col("cluster_no")),
            "centre_width": element_at(widths, col("cluster_no")),
        }
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return the 1-based index of the nearest centroid, breaking ties by lowest index."""

    def squared_distance(centroid: Centroid) -> Column:
        dy, dx = (
            col(axis) - coord for axis, coord in zip(RESOLUTION_CAPABILITIES, centroid)
        )
        return dy * dy + dx * dx

    distances = array(*map(squared_distance, centroids))
    return array_position(distances, array_min(distances)).cast("int")


def _update_centroids(sizes: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Compute each cluster's weighted mean from exact sums. Empty clusters keep their centroid."""
    weight = col("record_count").cast("decimal(19, 0)")
    sums = sizes.groupBy(_nearest_centroid(centroids)).agg(
        F.sum("record_count"),
        *(F.sum(weight * col(axis)) for axis in RESOLUTION_CAPABILITIES)
    )
    means = {
        cluster_no: (int(height_sum) / count, int(width_sum) / count)
        for cluster_no, count, height_sum, width_sum in sums.collect()
    }
    return [
        means.get(cluster_no, centroid)
        for cluster_no, centroid in enumerate(centroids, start=1)
    ]
