"""Models trained on embeddings, ratings and stored window metrics. Each logs a training summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.models import classifiers, clusters, ratings
from tickstream.plans.inputs import stored
from tickstream.sources.tables import read_table
from tickstream.sources.workspace import materialize

VECTOR_SIZE = 64


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster assignment (k=10) and squared distance to the centroid."""
    model = clusters.cluster_vectors(_load_vectors(spark, data_dir), "embedding", k=10)
    return model.rows.select("vec_id", "cluster_id", "squared_distance")


def vector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled vector's in-sample predicted probability of ``label >= 5``."""
    labelled_df = _load_vectors(spark, data_dir).select(
        "vec_id", "embedding", (F.col("label") >= 5).alias("positive")
    )
    labelled_df = labelled_df.dropna(subset=["positive"])
    model = classifiers.classify(labelled_df, labelled_df, "embedding", "positive")
    return model.rows.drop("embedding").withColumn(
        "predicted", F.col("probability") > 0.5
    )


def window_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored windows into four market regimes by price range and trading activity."""
    return clusters.window_regimes(stored(spark, data_dir)).rows


def next_window_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an anomaly in the 30 seconds after the latest stored windows."""
    return classifiers.next_anomaly_forecast(stored(spark, data_dir)).rows


def rating_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a factor model on 80% of the ratings and predict the held-out 20%."""
    is_held_out = F.col("rating_id") % 5 == 0
    return ratings.evaluate_on_held_out(
        _load_ratings(spark, data_dir), is_held_out
    ).rows


def asset_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten assets for each member with at least one rating."""
    return ratings.fit_factors(materialize(_load_ratings(spark, data_dir))).recommend(
        10
    )


def _load_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return clusters.filter_valid_vectors(embeddings_df, "embedding", VECTOR_SIZE)


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.latest_ratings(read_table(spark, data_dir, "asset_ratings"))
