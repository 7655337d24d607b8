"""Cluster series by their seasonal sales profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    count,
    get,
    lit,
    sqrt,
    zip_with,
)

from ledgertide.operators.seasonality import MONTHS_PER_YEAR
from ledgertide.runtime import materialize


def with_clusters(
    profiles: DataFrame, n_clusters: int = 6, seed: int = 42
) -> DataFrame:
    """Run k-means on ``profile`` and add each row's cluster assignment as ``cluster_no``."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0))
    points = profiles.withColumn("_point", array_to_vector("profile"))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol="cluster_no",
        k=n_clusters,
        seed=seed,
        solver="row",
    )
    return kmeans.fit(points).transform(points).drop("_point")


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size (``n_series``) and centroid (``mean_profile``)."""
    means = [avg(get("profile", month)) for month in range(MONTHS_PER_YEAR)]
    return clustered.groupBy("cluster_no").agg(
        count("*").alias("n_series"), array(*means).alias("mean_profile")
    )


def with_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the Euclidean ``distance`` from each profile to its cluster centroid."""
    diffs = zip_with("profile", "mean_profile", lambda value, mean: value - mean)
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    joined = clustered.join(broadcast(centroids), "cluster_no")
    return joined.select(*clustered.columns, distance.alias("distance"))
