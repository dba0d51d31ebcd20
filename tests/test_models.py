"""Model tests covering fit quality, held-out accuracy and agreement with brute-force results."""

import numpy as np
import pytest

from tests.support import (
    NAN,
    assert_rows,
    at,
    create_df,
    collect_sorted_rows,
    sample_dir,
    table,
)
from tickstream.models import classifiers, clusters, ratings
from tickstream.plans import models
from tickstream.sources.tables import read_table

VECTORS_SCHEMA = "id long, point array<double>, positive boolean"


@pytest.fixture(scope="module")
def blobs(spark):
    """Three well-separated clusters, assigned by ``id % 3``. The last is the positive class."""
    noise = np.random.default_rng(7).normal(scale=0.1, size=(60, 2))
    rows = [(n, (noise[n] + 10 * (n % 3)).tolist(), n % 3 == 2) for n in range(60)]
    return create_df(spark, VECTORS_SCHEMA, rows)


def nearest_centroid_accuracy(points, labels):
    """Return the fraction of points that are closest to their own cluster's centroid."""
    cluster_ids = np.unique(labels)
    centroids = np.stack(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    return (cluster_ids[nearest] == labels).mean()


def test_filters_out_invalid_vectors(spark):
    points = [[1.0, 2.0], [1.0], [1.0, NAN], [1.0, None], None]
    df = create_df(spark, VECTORS_SCHEMA, list(enumerate(points)))
    assert_rows(clusters.filter_valid_vectors(df, "point", 2).select("id"), [(0,)])


def test_k_means_finds_well_separated_clusters(blobs):
    model = clusters.cluster_vectors(blobs, "point", k=3)
    assert_rows(model.rows.select("id", "cluster_id"), [(n, n % 3) for n in range(60)])
    assert np.allclose(model.report["centres"], [[0, 0], [10, 10], [20, 20]], atol=0.1)


def test_k_means_handles_fewer_points_than_clusters(spark):
    identical_df = create_df(spark, VECTORS_SCHEMA, [(0, [1.0, 1.0]), (1, [1.0, 1.0])])
    clustered_df = clusters.cluster_vectors(identical_df, "point", k=3).rows
    assert_rows(clustered_df.select("cluster_id", "squared_distance"), [(0, 0.0)] * 2)
    assert clusters.cluster_vectors(identical_df.limit(0), "point", k=3).rows.isEmpty()


def test_sample_clustering_converges_and_is_deterministic(spark):
    data_dir = sample_dir("sf0.001")
    clustered_df = models.vector_clusters(spark, data_dir)
    assert collect_sorted_rows(clustered_df) == collect_sorted_rows(
        models.vector_clusters(spark, data_dir)
    )
    pdf = clustered_df.join(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id"
    ).toPandas()
    assert set(pdf.cluster_id) == set(range(10))
    assert (
        nearest_centroid_accuracy(np.stack(pdf.embedding), pdf.cluster_id.to_numpy())
        >= 0.95
    )


def test_regimes_are_compact_and_ordered_by_price_range(spark):
    pdf = models.window_regimes(spark, sample_dir("sf0.01")).toPandas()
    features = pdf[["log_range", "log_trades"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    assert pdf.groupby("regime").log_range.mean().is_monotonic_increasing
    assert nearest_centroid_accuracy(scaled.to_numpy(), pdf.regime.to_numpy()) >= 0.95
    squared_errors = (scaled - scaled.groupby(pdf.regime).transform("mean")) ** 2
    assert squared_errors.to_numpy().sum() <= 0.6 * (scaled**2).to_numpy().sum()


def test_probabilities_do_not_saturate_on_separable_classes(blobs):
    model = classifiers.classify(blobs, blobs, "point", "positive")
    assert len(model.report["weights"]) == 2
    for row in model.rows.collect():
        assert 0 < row.probability < 1
        assert (row.probability > 0.5) == row.positive


def test_single_class_training_set_predicts_smoothed_prior(blobs):
    model = classifiers.classify(blobs.filter("positive"), blobs, "point", "positive")
    assert_rows(model.rows.select("probability").distinct(), [(21 / 22,)])


def test_sample_classifier_beats_base_rate_log_loss(spark):
    pdf = models.vector_classifier(spark, sample_dir("sf0.001")).toPandas()

    def log_loss(probability):
        return -np.log(np.where(pdf.positive, probability, 1 - probability)).mean()

    assert log_loss(pdf.probability) < log_loss(pdf.positive.mean())


def test_anomaly_forecast_exceeds_min_auc_on_held_out_windows(spark):
    pdf = models.next_window_anomaly_model(spark, sample_dir("sf0.01")).toPandas()
    pos_scores, neg_scores = (
        pdf.probability[pdf.next_anomaly == label].to_numpy() for label in (True, False)
    )
    assert (pos_scores[:, None] > neg_scores).mean() > 0.7


@pytest.mark.parametrize(("examples", "scored"), [(10, [8, 9]), (11, [9, 10])])
def test_forecast_uses_chronological_80_20_split(spark, examples, scored):
    cells = {
        "symbol": "A",
        "price_range_pct": "1",
        "trade_count": "2",
        "anomaly": "true",
    }
    window_ends = [30_000 * i for i in range(examples + 1)]
    rows = [
        {"row_key": f"A#{end}", "window_end_ms": str(end), **cells}
        for end in window_ends
    ]
    forecast = classifiers.next_anomaly_forecast(table(spark, "metric_store", rows))
    assert_rows(
        forecast.rows.select("row_key"), [(f"A#{window_ends[i]}",) for i in scored]
    )


def test_keeps_only_latest_finite_rating(spark):
    rows = [
        (1, 1, "A", 1.0, at(5)),
        (2, 1, "A", 2.0, at(5)),
        (3, 1, "A", 3.0, at(0)),
        (4, 1, "A", NAN, at(9)),
        (5, None, "A", 4.0, at(0)),
    ]
    assert_rows(
        ratings.latest_ratings(table(spark, "asset_ratings", rows)), [(2, 1, "A", 2.0)]
    )


def test_held_out_rating_rmse_beats_mean_baseline(spark):
    pdf = models.rating_factor_model(spark, sample_dir("sf0.01")).toPandas()
    assert len(pdf) >= 1_000
    assert np.sqrt(((pdf.prediction - pdf.rating) ** 2).mean()) < pdf.rating.std(ddof=0)


def test_factorization_recovers_low_rank_matrix(spark, as_if_huge):
    rows = [
        (2**40 + m, f"S{s}", (1 + m % 3) * (1 + s / 4))
        for m in range(12)
        for s in range(5)
    ]
    train_df = create_df(spark, "member_id long, symbol string, rating double", rows)
    predictions = (
        ratings.fit_factors(train_df, rank=2, iterations=2).predict(train_df).toPandas()
    )
    assert np.allclose(predictions.prediction, predictions.rating, atol=0.1)


@pytest.mark.parametrize("block_rows", [100, 2])
def test_recommendations_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(ratings, "BLOCK_ROWS", block_rows)
    user_factors, item_factors = np.random.default_rng(8).normal(size=(2, 9, 3)).round()
    symbols = "abcdefghi"
    model = ratings.FactorModel(
        create_df(
            spark,
            "member_id long, factors array<double>",
            list(enumerate(user_factors.tolist())),
        ),
        create_df(
            spark,
            "symbol string, factors array<double>",
            list(zip(symbols, item_factors.tolist())),
        ),
    )
    expected = [
        (member_id, rank, symbols[symbol_idx], float(scores[symbol_idx]))
        for member_id, scores in enumerate(user_factors @ item_factors.T)
        for rank, symbol_idx in enumerate(
            np.argsort(-scores, kind="stable")[:3], start=1
        )
    ]
    assert_rows(model.recommend(3), expected)


def test_recommends_ten_assets_per_rater_with_above_average_mean_rating(spark):
    data_dir = sample_dir("sf0.01")
    ratings_pdf = ratings.latest_ratings(
        read_table(spark, data_dir, "asset_ratings")
    ).toPandas()
    recs_pdf = (
        models.asset_recommendations(spark, data_dir).toPandas().sort_values("place")
    )
    by_member = recs_pdf.groupby("member_id")
    assert by_member.symbol.nunique().to_dict() == dict.fromkeys(
        ratings_pdf.member_id, 10
    )
    assert by_member.score.is_monotonic_decreasing.all()
    assert recs_pdf.merge(ratings_pdf).rating.mean() > ratings_pdf.rating.mean()
