"""Quality filtering by weak supervision, using only built-in Spark functions.

Each rule votes a document good or bad, or abstains. Expectation-maximisation estimates each
rule's accuracy on good and on bad documents from the votes alone (Dawid and Skene, 1979).
A document is then scored by its posterior probability of being good, so a rule that often
flags good text cannot reject a document by itself.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.columns import WORD_PATTERN, let, text_or_empty
from tickstream.sources.workspace import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Characters that are common in markup and spam but rare in prose.
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Pseudo-count added to each estimate to stabilise it on small corpora.
_PRIOR_VOTES = 10.0
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.95
_PRIOR_ACCURACY_ON_BAD = 0.5

_MOST_STEPS, _SETTLED = 500, 1e-9


@dataclass(frozen=True)
class Rule:
    """A labelling rule with two SQL predicates on ``text_statistics``. Abstains if neither holds."""

    name: str
    good: str
    bad: str
    fewest_words: int = 20

    def vote(self) -> Column:
        return (
            F.when(F.col("n_words") < self.fewest_words, ABSTAIN)
            .when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", "n_words >= 50", "n_words < 10", fewest_words=0),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
    ),
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters >= 0.93 * word_chars", "n_letters < 0.88 * word_chars"),
    Rule("capitals", "n_capitals <= 0.1 * n_letters", "n_capitals > 0.4 * n_letters"),
    Rule(
        "exclamations",
        "n_exclamations <= 0.02 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    Rule("punctuation", "n_marks <= 0.35 * n_words", "n_marks > 0.5 * n_words"),
    Rule(
        "line_endings",
        "n_closed_lines >= 0.7 * n_lines",
        "n_closed_lines < 0.3 * n_lines",
    ),
    Rule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words <= 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words >= pow(n_words, 0.88)",
        "n_distinct_words < pow(n_words, 0.8)",
    ),
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the counts used by the rules (all 0 for missing text).

    ``word_chars`` counts the code points in words, and ``n_marks`` those that are neither letters
    nor digits. Only lines containing a word are counted; ``n_dup_lines`` counts duplicates of an
    earlier line and ``n_closed_lines`` those ending in terminal punctuation. ``n_repeat_words``
    counts the words covered by a word trigram that occurs more than once in the text.
    """
    text = text_or_empty()
    tokenized = docs.select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Only a few percent of the characters remain, so each character class is cheap to count.
        F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("unusual"),
    )
    word_chars = F.length(F.concat_ws("", "words"))
    punctuated = F.filter(
        "lines", lambda line: F.right(line, F.lit(4)).rlike(r"""[.!?。]["')]?\s*$""")
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": word_chars,
        "n_symbols": _count_characters(SYMBOL_PATTERN),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(F.col("words")),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_letters": word_chars - _count_characters(r"[^\p{L}\p{M}]"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_marks": _count_characters(r"[^\p{L}\p{M}\p{N}]"),
        "n_exclamations": _count_characters("!"),
        "n_lines": F.size("lines"),
        "n_closed_lines": F.size(punctuated),
    }
    return tokenized.select(
        "doc_id", *[n.cast("long").alias(name) for name, n in counts.items()]
    )


def _count_characters(pattern: str) -> Column:
    return F.regexp_count("unusual", F.lit(pattern))


def _words_in_repeated_windows(words: Column, ngram_size: int = 3) -> Column:
    """Count the words in repeated n-grams in O(n log n), sorting to make duplicates adjacent."""
    ngram_count = F.size(words) - (ngram_size - 1)

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *[F.get(words, start + offset) for offset in range(ngram_size)]
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(ngrams, index - 1)
            next_ngram = F.get(ngrams, index + 1)
            return (ngram["phrase"] == prev_ngram["phrase"]) | (
                ngram["phrase"] == next_ngram["phrase"]
            )

        positions = F.transform(
            F.filter(ngrams, is_duplicate),
            lambda ngram: F.sequence(ngram["start"], ngram["start"] + (ngram_size - 1)),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), ngram_count - 1), build_ngram)
    )
    return F.when(ngram_count > 1, let(sorted_ngrams, count_covered_words)).otherwise(0)


@dataclass(frozen=True)
class LabelModel:
    """The class prior of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> LabelModel:
        """Fit the model by expectation-maximisation on the document count per vote pattern."""
        sorted_counts = sorted(pattern_counts.items())
        model = cls._maximise([], n_rules)
        for _ in range(_MOST_STEPS):
            posteriors = [
                (votes, count, model.posterior(votes)) for votes, count in sorted_counts
            ]
            previous, model = model, cls._maximise(posteriors, n_rules)
            if math.dist(previous._parameters(), model._parameters()) < _SETTLED:
                break
        return model

    @classmethod
    def _maximise(
        cls, posteriors: list[tuple[tuple[int, ...], int, float]], n_rules: int
    ) -> LabelModel:
        good_counts = [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in range(n_rules)]
        bad_counts = [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in range(n_rules)]
        for votes, count, p_good in posteriors:
            for rule_index, vote in enumerate(votes):
                good_counts[rule_index][vote] += count * p_good
                bad_counts[rule_index][vote] += count * (1 - p_good)
        sensitivity = [
            _smoothed_rate(n[GOOD], n[BAD], _PRIOR_ACCURACY_ON_GOOD)
            for n in good_counts
        ]
        specificity = [
            _smoothed_rate(n[BAD], n[GOOD], _PRIOR_ACCURACY_ON_BAD) for n in bad_counts
        ]
        # Clamp at chance level: a rule may be uninformative, but its vote is never inverted.
        specificity = [
            max(spec, 1 - sens) for spec, sens in zip(specificity, sensitivity)
        ]
        good_share = _smoothed_rate(
            sum(good_counts[0].values()), sum(bad_counts[0].values()), _PRIOR_GOOD_SHARE
        )
        return cls(good_share, tuple(sensitivity), tuple(specificity))

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return the vote's log-likelihood ratio in favour of the document being good."""
        sensitivity = self.accuracy_on_good[rule_index]
        specificity = self.accuracy_on_bad[rule_index]
        if vote == ABSTAIN:
            return 0.0
        return math.log(
            sensitivity / (1 - specificity)
            if vote == GOOD
            else (1 - sensitivity) / specificity
        )

    def posterior(self, votes: Sequence[int]) -> float:
        log_odds = self.prior_log_odds + sum(
            map(self.evidence, range(len(votes)), votes)
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        log_odds = F.lit(self.prior_log_odds)
        for rule_index, vote in enumerate(votes):
            log_ratios = F.lit(
                [self.evidence(rule_index, label) for label in (BAD, ABSTAIN, GOOD)]
            )
            log_odds += F.get(log_ratios, vote - BAD)
        return (1 + F.tanh(log_odds / 2)) / 2


def _smoothed_rate(hits: float, misses: float, prior: float) -> float:
    return (hits + prior * _PRIOR_VOTES) / (hits + misses + _PRIOR_VOTES)


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Return ``text_statistics`` with ``votes``, ``quality`` and ``kept``, and the fitted model.

    A document is kept if it contains a word and its posterior ``quality`` is at least
    ``threshold``. Every row is scored and contributes to the fit, including duplicates and rows
    with a null id. The texts are read once, and the fit uses only the row count per vote pattern,
    of which there are at most 3 ** len(rules).
    """
    statistics = materialize(text_statistics(docs))
    with_votes = statistics.withColumn(
        "votes", F.struct(*[r.vote().alias(r.name) for r in rules])
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    model = LabelModel.fit(pattern_counts, len(rules))
    quality = model.posterior_column([F.col("votes")[rule.name] for rule in rules])
    passes_filter = (F.col("quality") >= threshold) & (F.col("n_words") > 0)
    return (
        with_votes.withColumn("quality", quality).withColumn("kept", passes_filter),
        model,
    )
