"""Clustering of fare curves over the last days before departure."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import days_to_departure
from farelens.operators.checks import daily_lows
from farelens.schemas import SERIES_KEY
from farelens.sources.scratch import materialize


def departure_curves(log: DataFrame, days: int = 6) -> DataFrame:
    """Return daily lows divided by their mean, for series priced on each of their last `days` days."""
    lows = daily_lows(log.filter(days_to_departure().between(0, days - 1)))
    series_lows = lows.groupBy(*SERIES_KEY).agg(
        *aliased_columns(
            lows="sort_array(collect_list(struct(check_date, low))).low",
            mean="avg(low)",
        )
    )
    return series_lows.filter(f"size(lows) = {days}").select(
        *SERIES_KEY, *aliased_columns(curve="transform(lows, low -> low / mean)")
    )


def cluster_curves(
    log: DataFrame, num_clusters: int = 4, days: int = 6, seed: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the departure curves; return each series with its `cluster_id`, and each cluster's `centre` and size."""
    curves = materialize(departure_curves(log, days), "curves")
    mean_curve = F.array(*(F.avg(F.col("curve")[day]) for day in range(days)))
    centroids = [[1.0] * days]
    # MLlib fails if initialization finds fewer than k distinct points.
    num_clusters = curves.select("curve").distinct().limit(num_clusters).count()
    if num_clusters > 1:
        kmeans = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters + 1, maxIter=200, tol=1e-4
        )
        model = kmeans.fit(curves.select(array_to_vector("curve").alias("features")))
        centroids = _repair_empty_clusters(
            curves,
            [centroid.tolist() for centroid in model.clusterCenters()],
            num_clusters,
            mean_curve,
        )
    assignments = curves.withColumn("cluster_id", _nearest_cluster_id(centroids))
    return assignments, assignments.groupBy("cluster_id").agg(
        *aliased_columns(centre=mean_curve, series_count="count(*)")
    )


def _repair_empty_clusters(
    curves: DataFrame,
    centroids: list[list[float]],
    num_clusters: int,
    mean_curve: Column,
) -> list[list[float]]:
    """Drop clusters that k-means left empty and, where possible, replace them by splitting clusters with distinct curves."""
    cluster_aggs = aliased_columns(
        centre=mean_curve, least="min(curve)", greatest="max(curve)"
    )
    for _ in range(2 * num_clusters):
        clusters = sorted(
            curves.groupBy(_nearest_cluster_id(centroids).alias("cluster_id"))
            .agg(*cluster_aggs)
            .collect()
        )
        splittable = next(
            (cluster for cluster in clusters if cluster.least != cluster.greatest), None
        )
        if len(clusters) == num_clusters or splittable is None:
            return [centroids[cluster.cluster_id] for cluster in clusters]
        centroids = [
            cluster.centre for cluster in clusters if cluster is not splittable
        ] + [splittable.least, splittable.greatest]
    raise ArithmeticError(f"The curves did not settle into {num_clusters} clusters.")


def _nearest_cluster_id(centroids: list[list[float]]) -> Column:
    distances = (
        " + ".join(f"pow(curve[{day}] - {x!r}D, 2)" for day, x in enumerate(centroid))
        for centroid in centroids
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {cluster_id} AS id)"
        for cluster_id, distance in enumerate(distances)
    )
    return F.expr(f"array_min(array({candidates})).id")
