"""Select documents that resemble a target corpus using importance resampling (DSIR).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their
weights (Xie, Santurkar, Ma and Liang, 2023).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.arrays import mix64
from tickstream.llm.columns import text_or_empty
from tickstream.llm.ordering import tiebreaker_column, uniform_draw, with_offset
from tickstream.llm.texts import TextBuffer, bucket_counts, text_score
from tickstream.sources.workspace import materialize

# How far below 0 a log weight may be and still count towards the default sample size. The per-byte
# term allows for small differences between the target and raw corpora, such as language mix.
_LEEWAY, _LEEWAY_PER_BYTE = 8.0, 0.01

# Smoothing pseudocount per bucket. Without it, n-grams missing by chance from a small target
# corpus would accumulate into a penalty on any long text.
_PRIOR_NGRAMS = 300


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw relative frequency for each n-gram hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, target: DataFrame, raw: DataFrame, num_buckets: int = 10_000
    ) -> ImportanceModel:
        """Fit the model on n-gram counts from the ``text`` column of both corpora."""
        target_counts, raw_counts = (
            bucket_counts(
                docs, lambda texts: ngrams(texts, num_buckets)[1], num_buckets
            )
            for docs in (target, raw)
        )
        return cls.from_counts(target_counts, raw_counts)

    @classmethod
    def from_counts(
        cls, target_counts: np.ndarray, raw_counts: np.ndarray
    ) -> ImportanceModel:
        """Build a model from bucket counts.

        Sparse buckets are smoothed towards the weighted median ratio, floored at 1. An empty
        target gives every bucket the same ratio.
        """
        expected = (
            (raw_counts + 1)
            / (raw_counts.sum() + len(raw_counts))
            * target_counts.sum()
        )
        ratios = (target_counts + 1) / (expected + 1)
        prior = max(
            np.quantile(ratios, 0.5, weights=raw_counts + 1, method="inverted_cdf"), 1
        )
        return cls(
            np.log((target_counts + _PRIOR_NGRAMS * prior) / (expected + _PRIOR_NGRAMS))
        )

    def log_weights(self, texts: TextBuffer) -> np.ndarray:
        text_idx, buckets = ngrams(texts, len(self.log_ratios))
        return np.bincount(text_idx, self.log_ratios[buckets], len(texts))


def ngrams(texts: TextBuffer, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each unigram and bigram.

    Tokens are runs of alphanumerics or of punctuation. A bigram is hashed from the difference of
    its token hashes, so all repeated-word bigrams share one bucket. This lets the models learn
    how rare word repetition is, even for unseen words.
    """
    tokens, _ = texts.tokens()
    unigram_hashes = texts.hashes(tokens)
    same_text = tokens.owners[1:] == tokens.owners[:-1]
    hashes = np.concatenate([unigram_hashes, mix64(np.diff(unigram_hashes)[same_text])])
    text_idx = np.concatenate([tokens.owners, tokens.owners[1:][same_text]])
    return text_idx, ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)


@dataclass(frozen=True)
class Selection:
    """A sample consisting of the documents whose ``sampling_key`` is at least ``cutoff``."""

    model: ImportanceModel
    seed: int
    weighed: DataFrame
    cutoff: float

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``sampling_key`` and ``kept`` for each document."""
        return self.weighed.withColumn("kept", F.col("sampling_key") >= self.cutoff)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows unchanged. Weights are recomputed to avoid a shuffle."""
        return docs.filter(
            text_score(self.model.log_weights) + _gumbel_noise(self.seed) >= self.cutoff
        )


def resample(
    docs: DataFrame, model: ImportanceModel, count: int | None = None, seed: int = 0
) -> Selection:
    """Sample ``count`` documents, or all of them if there are fewer.

    ``count`` defaults to the number of documents that are plausible under the target model, so
    the drop rate tracks the fraction of low-quality text. A text with no tokens has log weight 0.
    The noise is a hash of id and text, so reruns are deterministic and duplicate rows are kept or
    dropped together, even if that exceeds ``count``.
    """
    scored_df = docs.select(
        "doc_id",
        text_score(model.log_weights).alias("log_weight"),
        _gumbel_noise(seed).alias("noise"),
        (_LEEWAY + _LEEWAY_PER_BYTE * F.octet_length(text_or_empty())).alias("leeway"),
        tiebreaker_column(),
    )
    scored_df = materialize(scored_df)
    if count is None:
        count = scored_df.filter("log_weight >= -leeway").count()
    keyed_df = scored_df.withColumn(
        "sampling_key", F.col("log_weight") + F.col("noise")
    )
    sort_keys = [-F.col("sampling_key"), F.col("serial")]
    ranked_df = with_offset(
        keyed_df.select("sampling_key", "serial"), sort_keys, "rank"
    )
    cutoff = (
        ranked_df.filter(F.col("rank") < count).agg(F.min("sampling_key")).first()[0]
    )
    weights_df = keyed_df.select("doc_id", "log_weight", "sampling_key")
    return Selection(
        model, seed, weights_df, float("inf") if cutoff is None else cutoff
    )


def _gumbel_noise(seed: int) -> Column:
    return -F.log(-F.log(uniform_draw(F.col("doc_id"), F.col("text"), F.lit(seed))))
