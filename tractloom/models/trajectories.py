"""Cluster rent trajectories by their normalized shape using k-means."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from tractloom.models.regression import clamp_sql
from tractloom.operators.panel import pivot_years
from tractloom.operators.series import sorted_median_sql
from tractloom.parallel import run_concurrently
from tractloom.storage.scratch import materialize, materialize_and_measure

# Clamp log values to within this distance of their median, so one outlier year cannot dominate a shape.
SHAPE_LIMIT = 0.5
# k-means often converges to a poor local optimum, so keep the best of several initializations.
_N_INITIALIZATIONS = 3


def normalize_trajectories(
    series: DataFrame, value_column: str, years: Sequence[int]
) -> DataFrame:
    """Return ``(geoid, shape)`` for tracts with data in every year. A shape holds clamped, median-centred log values."""
    log_values = series.selectExpr("geoid", "year", f"ln({value_column}) AS log")
    complete_df = pivot_years(log_values, ["geoid"], "log", years, "log_").dropna()
    log_columns = [f"log_{year}" for year in years]
    shape_sql = ", ".join(
        clamp_sql(f"{column} - centre", SHAPE_LIMIT) for column in log_columns
    )
    return (
        complete_df.withColumn(
            "ordered", expr(f"sort_array(array({', '.join(log_columns)}))")
        )
        .withColumn("centre", expr(sorted_median_sql("ordered")))
        .selectExpr("geoid", f"array({shape_sql}) AS shape")
    )


def cluster_trajectories(
    shapes: DataFrame, n_clusters: int, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Cluster the shapes into at most ``n_clusters`` clusters.

    Return the assignments ``(geoid, cluster_no, distance)`` and the clusters ``(cluster_no, n_tracts, mean_shape)``.
    """
    shapes, metrics = materialize_and_measure(
        shapes, length="max(size(shape))", varied="min(shape) < max(shape)"
    )
    if not metrics["varied"]:
        labelled = shapes.withColumn("cluster_no", lit(1))
    else:
        features_df = shapes.withColumn("features", array_to_vector(col("shape")))
        estimators = (
            KMeans(k=n_clusters, seed=seed + i, maxIter=40, tol=1e-3)
            for i in range(_N_INITIALIZATIONS)
        )
        models = run_concurrently(
            shapes.sparkSession,
            *(partial(estimator.fit, features_df) for estimator in estimators),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        labelled = best_model.transform(features_df).selectExpr(
            "geoid", "shape", "prediction + 1 AS cluster_no"
        )
    means_sql = ", ".join(f"avg(shape[{i}])" for i in range(metrics["length"] or 1))
    clusters = materialize(
        labelled.groupBy("cluster_no").agg(
            expr("count(*) AS n_tracts"), expr(f"array({means_sql}) AS mean_shape")
        )
    )
    distance_sql = "sqrt(aggregate(zip_with(shape, mean_shape, (a, b) -> a - b), 0D, (total, d) -> total + d * d))"
    assignments = labelled.join(broadcast(clusters), "cluster_no")
    return (
        assignments.selectExpr("geoid", "cluster_no", f"{distance_sql} AS distance"),
        clusters,
    )
