"""K-means clustering of feature vectors and stored window metrics."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.numbers import parse_finite_cell, cell_integer, is_finite
from tickstream.functions.vectors import constant_vector, squared_distance
from tickstream.models.fitted import SEED, FitResult, report_fit
from tickstream.sources.workspace import materialize

# Fitting runs until convergence, but MLlib requires a value for maxIter.
_NO_ITERATION_LIMIT = 2**31 - 1

# Partial sums merge in nondeterministic order. Round off the floating-point noise so reruns match.
_CENTRE_DIGITS = 10


def filter_valid_vectors(df: DataFrame, features_col: str, size: int) -> DataFrame:
    """Keep rows whose array has exactly ``size`` values, all finite, and cast them to double."""
    is_valid = (F.size(features_col) == size) & F.forall(features_col, is_finite)
    return df.filter(is_valid).withColumn(
        features_col, F.col(features_col).cast("array<double>")
    )


def cluster_vectors(
    df: DataFrame, features_col: str, k: int, tolerance: float = 1e-4
) -> FitResult:
    """Add ``cluster_id`` and ``squared_distance`` for the nearest of at most ``k`` centroids.

    Fitting stops when the total squared centroid shift is at most ``tolerance``. Centroids
    are numbered in lexicographic order and reported as ``centres``.
    """
    if df.isEmpty():
        empty_df = df.withColumns(
            {"cluster_id": F.lit(0), "squared_distance": F.lit(0.0)}
        )
        return report_fit("k-means", empty_df, centres=[])

    features_df = df.withColumn("features", array_to_vector(features_col))
    # MLlib's tol applies to each centroid's unsquared shift.
    kmeans = KMeans(
        k=k, seed=SEED, tol=math.sqrt(tolerance / k), maxIter=_NO_ITERATION_LIMIT
    )
    model = kmeans.fit(features_df.select("features"))
    fitted_centroids = [
        [float(f"{value:.{_CENTRE_DIGITS}g}") for value in centroid]
        for centroid in model.clusterCenters()
    ]
    centroids = sorted(fitted_centroids)
    cluster_id = F.lit([centroids.index(centroid) for centroid in fitted_centroids])[
        F.col("prediction")
    ]
    assigned_centroid = F.array(*map(constant_vector, centroids))[cluster_id]
    assignments = model.transform(features_df).select(
        *df.columns,
        cluster_id.alias("cluster_id"),
        squared_distance(F.col(features_col), assigned_centroid).alias(
            "squared_distance"
        ),
    )
    return report_fit("k-means", assignments, centres=centroids)


def window_regimes(stored_df: DataFrame, k: int = 4) -> FitResult:
    """Cluster stored windows by standardized log price range and log trade count.

    Regimes are numbered by ascending price range. The report lists each one's centroid and size.
    """
    feature_cols = ["log_range", "log_trades"]
    price_range = parse_finite_cell("price_range_pct")
    trade_count = cell_integer("trade_count")
    windows = materialize(
        stored_df.filter((price_range >= 0) & (trade_count > 0)).select(
            "row_key",
            F.log1p(price_range).alias("log_range"),
            F.log(trade_count).alias("log_trades"),
        )
    )
    stats = windows.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in feature_cols]
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, stats)
    ]
    result = cluster_vectors(
        windows.withColumn("point", F.array(*scaled_features)), "point", k
    )
    assignments = result.rows.select(
        "row_key", *feature_cols, F.col("cluster_id").alias("regime")
    )
    sizes = dict(assignments.groupBy("regime").count().take(k))
    regimes = [
        {
            "regime": regime,
            "size": sizes.get(regime, 0),
            **{
                name: mean + value * stddev
                for name, value, (mean, stddev) in zip(feature_cols, centroid, stats)
            },
        }
        for regime, centroid in enumerate(result.report["centres"])
    ]
    return report_fit("window regimes", assignments, regimes=regimes)
