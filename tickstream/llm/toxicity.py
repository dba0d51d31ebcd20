"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation provides confirmed positives but no confirmed negatives, and the rest of the corpus
also contains toxic text. Given the class prior, the negative-class risk is estimated as the loss
on all text minus the prior-weighted loss on the positives. Overfitting drives this estimate below
zero, so training then applies a non-negative correction (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.arrays import distinct, mix64, split_by_owner
from tickstream.llm.ordering import bounded_sample, sample_by_id
from tickstream.llm.texts import (
    Spans,
    TextBuffer,
    bucket_counts,
    map_batches,
    text_batches,
    text_score,
)
from tickstream.sources.workspace import materialize, work_scope

_BUCKET_BITS = 21
_STEM_BYTES = 4

# Minimum log-likelihood ratio for a term to count as overrepresented in confirmed documents.
_MIN_TERM_SIGNIFICANCE = 2.5

# Length normalization downweights terms in long texts. Padding stops one term dominating a short text.
_PADDING_WORDS, _DAMPING_POWER = 100, 0.75

_STEPS = 300
_RATE = 0.3
_MOMENTUM = 0.9
_MEMORY = 0.99
_PENALTY = 0.01


@dataclass(frozen=True)
class Examples:
    """Sparse document-term matrix: document ``owners[i]`` contains vocabulary term ``terms[i]``."""

    owners: np.ndarray
    terms: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, vocabulary: np.ndarray) -> Examples:
        doc_indices, buckets, n_words = _extract_terms(texts)
        in_vocab = np.isin(buckets, vocabulary, kind="table")
        return cls(
            doc_indices[in_vocab],
            np.searchsorted(vocabulary, buckets[in_vocab]),
            n_words,
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return the log odds for each document. The last weight is the intercept."""
        sums = np.bincount(self.owners, weights[self.terms], len(self.n_words))
        return sums * self._damping() + weights[-1]

    def mean_gradient(self, logit_grads: np.ndarray, n_weights: int) -> np.ndarray:
        """Return the weight gradient of the mean loss, given each document's logit gradient."""
        term_grads = np.bincount(
            self.terms, (logit_grads * self._damping())[self.owners], n_weights - 1
        )
        return np.append(term_grads, logit_grads.sum()) / len(logit_grads)

    def _damping(self) -> np.ndarray:
        return (_PADDING_WORDS / (self.n_words + _PADDING_WORDS)) ** _DAMPING_POWER


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with one weight per hashed ``vocabulary`` term, followed by the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def scores(self, texts: TextBuffer) -> np.ndarray:
        return _sigmoid(Examples.of(texts, self.vocabulary).logits(self.weights))

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. Null or empty text uses only the intercept."""
        return text_score(self.scores)


def fit_toxicity(
    docs: DataFrame,
    confirmed_ids: DataFrame,
    prior: float,
    max_confirmed: int = 20_000,
    most_unlabelled: int = 100_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a model with ``confirmed_ids`` (by ``doc_id``) as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of documents that are toxic. Terms are words and word prefixes.
    They are counted across all documents, and the ``max_terms`` most overrepresented in the
    positives become features. The weights are fitted on samples of at most ``max_confirmed``
    ids and ``most_unlabelled`` rows. Null and duplicate ids in ``confirmed_ids`` are ignored.
    If there are no confirmed documents, every text scores ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share from 0 to 1")
    with work_scope():
        toxic_df = materialize(
            sample_by_id(docs.select("doc_id", "text"), confirmed_ids, max_confirmed)
        )
        if toxic_df.isEmpty():
            with np.errstate(divide="ignore"):
                return ToxicityModel(
                    np.empty(0, np.int64), np.log([prior]) - np.log1p(-prior)
                )
        counts = [_term_counts(df) for df in (toxic_df, docs)]
        vocabulary, scales = select_informative_terms(*counts, max_terms)
        positive = _sampled_examples(toxic_df, vocabulary, max_confirmed)
        unlabelled = _sampled_examples(docs, vocabulary, most_unlabelled)
    return ToxicityModel(vocabulary, minimise_risk(positive, unlabelled, prior, scales))


def select_informative_terms(
    toxic_counts: np.ndarray, corpus_counts: np.ndarray, max_terms: int
) -> tuple[np.ndarray, ...]:
    """Return buckets significantly overrepresented in toxic documents, with significance scales."""
    expected = corpus_counts * (toxic_counts.sum() / max(corpus_counts.sum(), 1))
    buckets = np.flatnonzero(toxic_counts > 2 * expected)
    observed = toxic_counts[buckets]
    expected = expected[buckets]
    significance = observed * np.log(observed / expected) - (observed - expected)
    top_indices = np.argsort(-significance, kind="stable")[:max_terms]
    selected = np.sort(top_indices[significance[top_indices] >= _MIN_TERM_SIGNIFICANCE])
    return buckets[selected], np.log(significance[selected] / _MIN_TERM_SIGNIFICANCE)


def minimise_risk(
    positive: Examples, unlabelled: Examples, prior: float, scales: np.ndarray
) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam. Terms with larger scales are regularized less."""
    scales = np.append(scales, 1.0)
    penalty = np.append(
        np.full(len(scales) - 1, _PENALTY / len(unlabelled.n_words)), 0.0
    )
    params, first_moment, second_moment = np.zeros((3, len(scales)))
    for step in range(_STEPS):
        gradient = scales * risk_gradient(positive, unlabelled, prior, params * scales)
        gradient += penalty * params
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        grad_rms = np.sqrt(second_moment / (1 - _MEMORY ** (step + 1))) + 1e-12
        params -= _RATE * (1 - step / _STEPS) * first_moment / grad_rms
        # Keep term weights non-negative: a term overrepresented in toxic text must not lower the score.
        params[:-1] = np.maximum(params[:-1], 0)
    return params * scales


def risk_gradient(
    positive: Examples, unlabelled: Examples, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Return the logistic PU risk gradient, or the correction if negative-class risk is below zero."""
    pos_logits = positive.logits(weights)
    unlabelled_logits = unlabelled.logits(weights)
    n_weights = len(weights)
    neg_risk = (
        np.logaddexp(0, unlabelled_logits).mean()
        - prior * np.logaddexp(0, pos_logits).mean()
    )
    neg_risk_grad = unlabelled.mean_gradient(_sigmoid(unlabelled_logits), n_weights)
    neg_risk_grad -= prior * positive.mean_gradient(_sigmoid(pos_logits), n_weights)
    if neg_risk < 0:
        return -neg_risk_grad
    return neg_risk_grad - prior * positive.mean_gradient(
        _sigmoid(-pos_logits), n_weights
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_terms(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (document index, term bucket) pairs and each document's word count."""
    texts = texts.lowered()
    tokens, is_word = texts.tokens()
    words = tokens[is_word]
    stems = Spans(
        words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES), words.owners
    )
    hashes = np.concatenate([texts.hashes(words), mix64(texts.hashes(stems))])
    buckets = (hashes >> 64 - _BUCKET_BITS).astype(np.int64)
    pairs = distinct(np.tile(words.owners, 2) << _BUCKET_BITS | buckets)
    n_words = np.bincount(words.owners, minlength=len(texts))
    return pairs >> _BUCKET_BITS, pairs & (1 << _BUCKET_BITS) - 1, n_words


def _term_counts(docs: DataFrame) -> np.ndarray:
    return bucket_counts(
        docs, lambda texts: _extract_terms(texts)[1], 1 << _BUCKET_BITS
    )


def _sampled_examples(
    docs: DataFrame, vocabulary: np.ndarray, max_docs: int
) -> Examples:
    """Sample up to ``max_docs`` documents, extracting vocabulary terms before collecting them."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch, texts in text_batches(batches):
            examples = Examples.of(texts, vocabulary)
            terms = split_by_owner(
                examples.terms.astype(np.int32), examples.owners, len(texts)
            )
            yield batch.column("key"), examples.n_words, terms

    keyed_df = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    features_df = materialize(
        map_batches(keyed_df, featurize, "key long, n_words long, terms array<int>")
    )
    sample = bounded_sample(features_df, F.col("key"), max_docs).toArrow()
    terms = sample["terms"].combine_chunks()
    doc_indices = terms.value_parent_indices().to_numpy()
    return Examples(
        doc_indices, terms.flatten().to_numpy(), sample["n_words"].to_numpy()
    )
