"""Buyer segmentation using k-means on log-transformed, standardized recency, frequency and spend (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from cartlake.storage.scratch import materialize

MEASURES = ("recency_days", "order_count", "spend_cents")
SEED = 7

Point = Sequence[float]


def with_segments(rfm_metrics: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add each buyer's ``segment``, numbered from 1 in ascending order of mean spend.

    Produces fewer than ``num_segments`` segments only if there are fewer distinct feature vectors.
    """
    log_cols = [log1p(name) for name in MEASURES]
    moments = rfm_metrics.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    if moments[0][0] is None:
        return rfm_metrics.withColumn("segment", lit(1))
    features = array(
        *(
            (col - mean) / std if std else lit(0.0)
            for col, (mean, std) in zip(log_cols, moments)
        )
    )
    buyers = materialize(rfm_metrics.withColumn("point", features), "points")

    model = KMeans(k=num_segments, seed=SEED, tol=0.01).fit(
        buyers.select(array_to_vector("point").alias("features"))
    )
    centroids, mean_spend = _reseed_empty_clusters(
        buyers, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )
    clusters_by_spend = sorted(mean_spend, key=lambda index: (mean_spend[index], index))
    segment = array_position(
        lit(clusters_by_spend), _nearest_centroid(centroids)["index"]
    ).cast("int")
    return buyers.withColumn("segment", segment).drop("point")


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = (
        struct(
            sum(
                (F.col("point")[axis] - value) ** 2
                for axis, value in enumerate(centroid)
            ).alias("distance"),
            lit(index).alias("index"),
        )
        for index, centroid in enumerate(centroids)
    )
    return array_min(array(*distances))


def _reseed_empty_clusters(
    buyers: DataFrame, centroids: list[Point], num_clusters: int
) -> tuple[list[Point], dict[int, float]]:
    """Reseed empty clusters and return the centroids and the mean spend of each non-empty cluster.

    K-means can leave a cluster empty. Its centroid is then replaced by the point farthest from its nearest centroid.
    """
    while True:
        clusters = (
            buyers.select("*", _nearest_centroid(centroids).alias("nearest"))
            .groupBy(F.col("nearest.index").alias("centre"))
            .agg(
                avg("spend_cents").alias("spend"),
                F.max(struct("nearest.distance", "point")).alias("farthest"),
            )
            .take(num_clusters)
        )
        distance, farthest_point = max(cluster.farthest for cluster in clusters)
        if len(clusters) == num_clusters or distance == 0:
            return centroids, {cluster.centre: cluster.spend for cluster in clusters}
        centroids = [
            *(centroids[cluster.centre] for cluster in clusters),
            farthest_point,
        ]
