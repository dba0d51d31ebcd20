"""Collaborative filtering on member ratings using alternating least squares (ALS).

Each half-step sums the normal equations per member or symbol with a regular aggregation, so
ratings for a skewed symbol are partially aggregated before the shuffle. MLlib's ALS would shuffle
them into a single block, and would require reindexing the 64-bit ids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.numbers import is_finite
from tickstream.functions.vectors import dot
from tickstream.models.fitted import SEED, FitResult, report_fit
from tickstream.operators.joins import lookup_join, pinned
from tickstream.operators.ordered import get_top_n_per_group
from tickstream.session import bind_to_session, ship_code_with_tasks
from tickstream.sources.workspace import IterationState, materialize

# Approximate number of members or symbols per block. A block pair yields a 32 MB score matrix.
BLOCK_ROWS = 2_000

_SCORE = "member_id long, symbol string, score double"


@dataclass(frozen=True)
class FactorModel:
    """Latent ``factors`` arrays for each ``member_id`` and each ``symbol``."""

    members: DataFrame
    symbols: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the factor dot product as ``prediction``, dropping unknown members and symbols."""
        members = self.members.withColumnRenamed("factors", "taste")
        joined_df = lookup_join(
            lookup_join(pairs, self.symbols, ["symbol"]), members, ["member_id"]
        )
        prediction = dot(F.col("taste"), F.col("factors"))
        return joined_df.select(*pairs.columns, prediction.alias("prediction"))

    def recommend(self, count: int) -> DataFrame:
        """Return the top ``count`` symbols for each member, with ``place`` and ``score``.

        Scores are computed by block matrix multiplication, emitting only each member's top
        candidates per block. The result is exact; ties are broken by ascending symbol.
        """
        ship_code_with_tasks()
        member_block, all_member_blocks = _blocks(self.members, "member_id")
        symbol_block, all_symbol_blocks = _blocks(self.symbols, "symbol")
        members = self.members.select(
            "*", member_block.alias("down"), all_symbol_blocks.alias("across")
        )
        symbols = self.symbols.select(
            "*", all_member_blocks.alias("down"), symbol_block.alias("across")
        )
        block_pairs = members.groupBy("down", "across").cogroup(
            symbols.groupBy("down", "across")
        )
        candidates = block_pairs.applyInArrow(
            lambda left, right: _top_scores(left, right, count), _SCORE
        )
        top_df = get_top_n_per_group(
            candidates, ["member_id"], [F.desc("score"), F.asc("symbol")], count
        )
        return top_df.select("member_id", "place", "symbol", "score")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest finite rating per member and symbol, breaking ties by ``rating_id``."""
    valid_df = ratings.dropna(subset=["member_id", "symbol"]).filter(
        is_finite(F.col("rating"))
    )
    latest = F.max(F.struct("rated_at", "rating_id", "rating")).alias("latest")
    return (
        valid_df.groupBy("member_id", "symbol")
        .agg(latest)
        .select("latest.rating_id", "member_id", "symbol", "latest.rating")
    )


def fit_factors(
    ratings: DataFrame, rank: int = 10, iterations: int = 5, reg_param: float = 0.01
) -> FactorModel:
    """Fit ALS on one ``rating`` per member and symbol. ``reg_param`` is scaled by rating count."""
    if iterations < 1:
        raise ValueError("fitting takes at least one iteration")
    ship_code_with_tasks()
    ratings = ratings.select("member_id", "symbol", "rating")
    factors_agg = _least_squares(rank, reg_param)
    state = IterationState()
    initial_df = (
        ratings.select("symbol")
        .distinct()
        .withColumn("factors", _initial_factors(rank))
    )
    symbols = state.save(initial_df)
    with pinned(ratings, ["member_id"]) as by_member:
        for remaining in reversed(range(iterations)):
            with_symbol_factors = lookup_join(
                by_member.rows, _flatten_factors(symbols, rank), ["symbol"]
            )
            members = with_symbol_factors.groupBy("member_id").agg(factors_agg)
            if not remaining:
                members = materialize(members)
            with_member_factors = by_member.join(_flatten_factors(members, rank))
            symbols = state.save(with_member_factors.groupBy("symbol").agg(factors_agg))
    spark = ratings.sparkSession
    return FactorModel(bind_to_session(spark, members), bind_to_session(spark, symbols))


def evaluate_on_held_out(ratings: DataFrame, is_held_out: Column) -> FitResult:
    """Fit without the held-out ratings, predict them, and report the ``rmse``."""
    ratings = materialize(ratings)
    predictions = fit_factors(ratings.filter(~is_held_out)).predict(
        ratings.filter(is_held_out)
    )
    rmse = F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))
    return report_fit(
        "rating factors", predictions, rmse=predictions.agg(rmse).first()[0]
    )


def _initial_factors(rank: int) -> Column:
    """Initialize the first factor to 1 to capture member bias, and the rest to small hashed noise."""
    noise = [F.hash("symbol", F.lit(SEED + i)) / 2**31 * 0.1 for i in range(1, rank)]
    return F.array(F.lit(1.0), *noise)


def _flatten_factors(df: DataFrame, rank: int) -> DataFrame:
    """Expand ``factors`` into non-nullable columns to keep the generated aggregation code small."""
    columns = [f"coalesce(get(factors, {i}), 0D) AS factor_{i}" for i in range(rank)]
    return df.selectExpr("* EXCEPT (factors)", *columns)


def _least_squares(rank: int, reg_param: float) -> Column:
    """Build an aggregate that solves for a group's ``factors`` with the other side's held fixed."""
    upper = np.triu_indices(rank)

    @F.arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        counts, targets, products = np.split(_as_matrix(sums), [1, 1 + rank], axis=1)
        gram = np.empty((len(sums), rank, rank))
        gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = products
        gram += reg_param * counts[:, :, None] * np.eye(rank)
        factors = np.linalg.solve(gram, targets[:, :, None]).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1, dtype=np.int32) * rank, factors
        )

    terms = [
        "1D",
        *[f"factor_{i} * rating" for i in range(rank)],
        *[f"factor_{row} * factor_{column}" for row, column in zip(*upper)],
    ]
    return solve(F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")).alias(
        "factors"
    )


def _as_matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _blocks(df: DataFrame, key: str) -> tuple[Column, Column]:
    """Return a row's hashed block id and an expression that explodes to all block ids."""
    count = df.count() // BLOCK_ROWS + 1
    block_id = F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    return block_id, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _top_scores(members: pa.Table, symbols: pa.Table, count: int) -> pa.Table:
    symbols = symbols.sort_by("symbol")
    scores = top_mask = np.zeros((len(members), len(symbols)))
    if scores.size:
        member_factors = _as_matrix(members["factors"].combine_chunks())
        symbol_factors = _as_matrix(symbols["factors"].combine_chunks())
        scores = member_factors @ symbol_factors.T
        count = min(count, len(symbols))
        cutoff = np.partition(scores, -count, axis=1)[:, [-count]]
        above, tied = scores > cutoff, scores == cutoff
        top_mask = above | (
            tied & (tied.cumsum(axis=1) <= count - above.sum(axis=1, keepdims=True))
        )
    member_indices, symbol_indices = np.nonzero(top_mask)
    return pa.table(
        {
            "member_id": members["member_id"].take(member_indices),
            "symbol": symbols["symbol"].take(symbol_indices),
            "score": scores[member_indices, symbol_indices],
        }
    )
