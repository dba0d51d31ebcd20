"""Logistic regression on feature vectors and stored window metrics."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.numbers import parse_finite_cell, cell_flag, cell_integer
from tickstream.functions.times import DAY_MS, floor_to
from tickstream.functions.vectors import constant_vector, dot
from tickstream.models.fitted import FitResult, report_fit
from tickstream.operators.cells import row_key
from tickstream.operators.joins import lookup_join
from tickstream.operators.ordered import with_running_total
from tickstream.settings import DEFAULT_RULE
from tickstream.sources.workspace import materialize

# A small L2 penalty keeps the weights finite when the classes are linearly separable.
_REG_PARAM = 1e-4

# Clip log odds so that probabilities never round to exactly 0 or 1 in double precision.
_MAX_LOG_ODDS = 36.0


def classify(
    train_df: DataFrame, test_df: DataFrame, features_col: str, label_col: str
) -> FitResult:
    """Fit boolean ``label_col`` on array ``features_col``, and add ``probability`` to ``test_df``.

    Probabilities are strictly between 0 and 1. If either class is missing from ``train_df``, every
    row gets the smoothed positive rate. The report contains ``weights`` and ``intercept``.
    """
    n_positive, n_negative = train_df.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    if not (n_positive and n_negative):
        prior = (n_positive + 1) / (n_positive + n_negative + 2)
        predictions = test_df.withColumn("probability", F.lit(prior))
        return report_fit(
            "one-class model",
            predictions,
            weights=[],
            intercept=math.log(prior / (1 - prior)),
        )

    features = array_to_vector(features_col).alias("features")
    estimator = LogisticRegression(regParam=_REG_PARAM, family="binomial")
    model = estimator.fit(
        train_df.select(features, F.col(label_col).cast("double").alias("label"))
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = dot(F.col(features_col), constant_vector(weights)) + model.intercept
    log_odds = F.least(
        F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
    )
    predictions = test_df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
    return report_fit(
        "logistic regression", predictions, weights=weights, intercept=model.intercept
    )


def next_anomaly_forecast(
    stored_df: DataFrame,
    lead_ms: int = DEFAULT_RULE.duration_ms,
    training_pct: int = 80,
) -> FitResult:
    """Predict whether the window ``lead_ms`` later is anomalous, from price range and trade count.

    Windows with a labelled successor are split chronologically to avoid temporal leakage: the
    model trains on the earliest ``training_pct`` percent and scores the rest.
    """
    end_ms = cell_integer("window_end_ms")
    price_range = parse_finite_cell("price_range_pct")
    trade_count = cell_integer("trade_count")
    windows = stored_df.filter(price_range.isNotNull() & (trade_count > 0)).select(
        "row_key",
        end_ms.alias("end_ms"),
        row_key(F.col("symbol"), F.try_add(end_ms, F.lit(lead_ms))).alias("next_key"),
        F.array(F.log1p(F.abs(price_range)), F.log(trade_count)).alias("point"),
    )
    labels = stored_df.select(
        F.col("row_key").alias("next_key"), cell_flag("anomaly").alias("next_anomaly")
    ).dropna()
    examples = materialize(lookup_join(windows, labels, ["next_key"]).drop("next_key"))
    is_train = F.col("end_ms") <= F.lit(
        _exact_percentile(examples, "end_ms", training_pct)
    )
    result = classify(
        examples.filter(is_train), examples.filter(~is_train), "point", "next_anomaly"
    )
    return FitResult(
        result.rows.select("row_key", "next_anomaly", "probability"), result.report
    )


def _exact_percentile(df: DataFrame, time_ms_col: str, pct: int) -> int | None:
    """Return the earliest timestamp with at least ``pct`` percent of the rows at or before it."""
    counts = df.groupBy(time_ms_col).agg(F.count("*").alias("rows"))
    day = floor_to(F.col(time_ms_col), DAY_MS)
    cumulative_counts = with_running_total(
        counts, [], time_ms_col, F.col("rows"), day, "rows_so_far"
    )
    reaches_percentile = (
        F.col("rows_so_far") * 100 >= df.agg(F.count("*")).scalar() * pct
    )
    return (
        cumulative_counts.filter(reaches_percentile).agg(F.min(time_ms_col)).first()[0]
    )
