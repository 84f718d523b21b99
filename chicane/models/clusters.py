"""K-means clustering of driver seasons into performance profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from chicane.features.base import classified_results
from chicane.functions.outcomes import FINISHED, flag, status_class
from chicane.models.fitting import MAX_ITERATIONS, require_convergence
from chicane.warehouse.star import Star

MEASURES = ("avg_grid", "avg_finish", "avg_points", "finish_rate")
MIN_STARTS = 5
PROFILES = 5


def compute_season_measures(star: Star) -> DataFrame:
    """Compute `MEASURES` for each driver season with at least `MIN_STARTS` grid starts that have a known outcome."""
    starts = (
        classified_results(star)
        .where(col("grid") > 0)
        .dropna(subset=["position_order", "points"])
    )
    seasons = starts.groupBy("driver_id", "year").agg(
        avg("grid").alias("avg_grid"),
        avg("position_order").alias("avg_finish"),
        avg("points").alias("avg_points"),
        avg(flag(status_class(col("status")) == FINISHED)).alias("finish_rate"),
        count("*").alias("starts"),
    )
    return seasons.where(col("starts") >= MIN_STARTS).drop("starts")


def with_clusters(
    seasons: DataFrame,
    num_clusters: int = PROFILES,
    seed: int = 1,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a `cluster` column to the materialised output of `compute_season_measures`.

    The measures are standardised so that they have equal weight.
    """
    stddev_exprs = (
        when(F.min(name) < F.max(name), stddev_pop(name)).alias(f"{name}_spread")
        for name in MEASURES
    )
    stats = seasons.agg(
        *(avg(name).alias(name) for name in MEASURES), *stddev_exprs
    ).first()
    non_constant_measures = [name for name in MEASURES if stats[f"{name}_spread"]]
    if not non_constant_measures:
        return seasons.withColumn("cluster", lit(0))

    standardised = [
        (col(name) - stats[name]) / stats[f"{name}_spread"]
        for name in non_constant_measures
    ]
    features_df = seasons.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=max_iterations,
        tol=0.01,
        predictionCol="cluster",
    ).fit(features_df)
    require_convergence("K-means", model.summary.numIter, max_iterations)
    return model.transform(features_df).drop("features")


def cluster_centres(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's number of `seasons` and its centroid in the original, unscaled units."""
    means = (avg(name).alias(name) for name in MEASURES)
    return clustered_df.groupBy("cluster").agg(count("*").alias("seasons"), *means)
