"""Lexicon-based toxicity scoring: a sigmoid of a text's weighted term matches per hundred words.

A lexicon can be written by hand or learned from labelled documents in any language. Terms and exception
phrases are mined in Spark; only the match table of the bounded sample is collected to the driver to fit
the weights. Scoring scans each text in full and needs no shuffle.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm import batches
from hireloom.llm.labelled import sample_training_data
from hireloom.llm.lexicon import WILDCARD, TermMatcher
from hireloom.storage.table import Table

THRESHOLD = 0.5

# Maximum number of labelled documents to train on. The number of terms learned from them is not capped.
MAX_TRAINING_ROWS = 20_000

# Match rates are per this many words. Shorter texts count as this long, so one match can't dominate the score.
RATE_BASE_WORDS = 100

# Word prefixes of these lengths are also evaluated as candidate stems.
_STEM_LENGTHS = (4, 5, 6, 7, 8)

# Minimum log-likelihood ratio of a term's document labels against the base rate.
_MIN_EVIDENCE = 6.0

_MIN_EXCEPTION_DOCUMENTS = 5
_L1_PENALTY = 0.05
_L2_PENALTY = 0.02
_FITTING_STEPS = 500
_SLICE_BYTES = 4 * batches.MEBIBYTE


@dataclass(frozen=True)
class Lexicon:
    """Toxicity ``weights`` for words, ``stem*``s and phrases. Matches inside ``exceptions`` phrases are ignored."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        exceptions: Sequence[str] = (),
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "Lexicon":
        """Train a lexicon to predict ``labels.toxic`` from text alone. It has no terms unless both classes occur."""
        sample = sample_training_data(docs, labels, "toxic", max_rows)
        base_rate = sample.select(F.avg("label")).first()[0]
        if base_rate in (None, 0, 1):
            return cls({}, tuple(exceptions))
        terms = _select_toxic_terms(sample, base_rate)
        exceptions = (*exceptions, *_find_exception_phrases(sample, terms, base_rate))
        weights, bias = _fit_weights(sample, terms, exceptions)
        return cls(
            {
                term: weight
                for term, weight in zip(terms, weights, strict=True)
                if weight
            },
            exceptions,
            bias,
        )

    @classmethod
    def load(cls, table: Table) -> "Lexicon":
        entries = sorted(table.read().collect(), key=lambda entry: entry.phrase)
        weights = {phrase: weight for phrase, weight in entries if weight is not None}
        exceptions = tuple(phrase for phrase, weight in entries if weight is None)
        return cls(weights, exceptions, table.current().labels["bias"])

    def save(self, table: Table) -> None:
        """Save the lexicon to a table for manual review and editing. Exceptions have a null weight."""
        entries = [(term, float(weight)) for term, weight in self.weights.items()]
        entries += [(phrase, None) for phrase in self.exceptions]
        table.replace(
            table.spark.createDataFrame(entries, "phrase string, weight double"),
            labels={"bias": self.bias},
        )

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1. Null, empty and other texts without matches score ``sigmoid(bias)``."""
        terms = list(self.weights)
        weights = list(self.weights.values())
        exceptions = self.exceptions
        bias = self.bias

        def make_kernel() -> batches.TextKernel:
            matcher = TermMatcher(terms, exceptions)

            def score_text(text: bytes) -> float:
                logit = bias + sum(
                    weights[term] * rate
                    for term, rate in _match_rates(matcher, text).items()
                )
                return (1 + math.tanh(logit / 2)) / 2

            return lambda texts: pa.array(
                map(score_text, texts.to_pylist()), pa.float64()
            )

        return batches.map_texts(text, make_kernel, "double", _SLICE_BYTES)

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose text scores below ``threshold``, preserving all columns and duplicates."""
        return docs.filter(self.score("text") < threshold)


def _match_rates(matcher: TermMatcher, text: bytes) -> dict[int, float]:
    folded, word_count = matcher.fold(text)
    counts = Counter(term for term, _, _ in matcher.find(folded))
    return {
        term: count * RATE_BASE_WORDS / max(word_count, RATE_BASE_WORDS)
        for term, count in counts.items()
    }


def _count_documents_by_phrase(
    sample: DataFrame,
    terms: Sequence[str],
    extract_phrases: Callable[[TermMatcher, str], Iterable[str]],
):
    """Count the ``toxic`` and ``clean`` documents containing each ``phrase`` extracted from the normalized texts."""

    def count_partition(rows: batches.Batches) -> batches.Batches:
        matcher = TermMatcher(terms)
        for batch in rows:
            clean, toxic = counts_by_label = Counter(), Counter()
            for text, label in zip(
                batch["text"], batch["label"].to_pylist(), strict=True
            ):
                counts_by_label[label].update(
                    set(extract_phrases(matcher, matcher.fold(text.as_py())[0]))
                )
            if phrases := list(clean.keys() | toxic.keys()):
                counts = (
                    [doc_counts[phrase] for phrase in phrases]
                    for doc_counts in (toxic, clean)
                )
                yield pa.record_batch(
                    [phrases, *counts], names=["phrase", "toxic", "clean"]
                )

    partial_counts = sample.mapInArrow(
        count_partition, "phrase string, toxic bigint, clean bigint"
    )
    return partial_counts.groupBy("phrase").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_toxic_terms(sample: DataFrame, base_rate: float) -> list[str]:
    """Return the words and stems that occur mostly in toxic documents, significantly above the base rate."""
    word = F.col("phrase")
    toxic = F.col("toxic")
    clean = F.col("clean")
    stems = (
        F.when(F.length(word) >= n, F.concat(F.left(word, F.lit(n)), F.lit(WILDCARD)))
        for n in _STEM_LENGTHS
    )
    toxic_rate = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.log(toxic_rate / base_rate) + F.coalesce(
        clean * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    significant_terms = (
        _count_documents_by_phrase(sample, [], lambda _, folded: folded.split())
        .withColumn("term", F.explode(F.array_compact(F.array(word, *stems))))
        .groupBy("term")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            F.max(toxic).alias("of_one_word"),
        )
        # Drop stems dominated by a single word, which would only add false positives with the same prefix.
        .filter(~F.col("term").endswith(WILDCARD) | (2 * F.col("of_one_word") <= toxic))
        .filter(
            (toxic_rate > (1 + base_rate) / 2) & (log_likelihood_ratio >= _MIN_EVIDENCE)
        )
    )
    return sorted(row.term for row in significant_terms.select("term").collect())


def _find_exception_phrases(
    sample: DataFrame, terms: Sequence[str], base_rate: float
) -> list[str]:
    """Return frequent bigrams that contain a matched word but whose toxic rate is at most the base rate."""
    benign_phrases = (
        _count_documents_by_phrase(sample, terms, _iter_context_bigrams)
        .filter(F.col("clean") >= _MIN_EXCEPTION_DOCUMENTS)
        .filter(F.col("toxic") <= base_rate * (F.col("toxic") + F.col("clean")))
    )
    return sorted(row.phrase for row in benign_phrases.select("phrase").collect())


def _iter_context_bigrams(matcher: TermMatcher, folded: str) -> Iterable[str]:
    for _, start, last in matcher.find(folded):
        end = folded.index(" ", last)
        if start > 0:
            yield folded[folded.rindex(" ", 0, start) + 1 : end]
        if end < len(folded) - 1:
            yield folded[start + 1 : folded.index(" ", end + 1)]


def _fit_weights(
    sample: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> tuple[list[float], float]:
    def make_kernel() -> batches.TextKernel:
        compute_rates = partial(_match_rates, TermMatcher(terms, exceptions))
        return lambda texts: pa.array(
            map(compute_rates, texts.to_pylist()), pa.map_(pa.int32(), pa.float32())
        )

    rates = batches.map_texts(
        F.col("text").cast("string"), make_kernel, "map<int, float>", _SLICE_BYTES
    )
    table = (
        sample.select("ticket", "label", rates.alias("rates"))
        .toArrow()
        .sort_by("ticket")
    )
    matches = table["rates"].combine_chunks()
    rows = np.repeat(np.arange(len(table)), np.diff(matches.offsets))
    return _logistic_fit(
        rows,
        matches.keys.to_numpy(),
        matches.items.to_numpy(),
        table["label"].to_numpy(),
        len(terms),
    )


def _logistic_fit(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
) -> tuple[list[float], float]:
    """Fit logistic regression on a sparse matrix using AdaGrad, with non-negative weights and a negative bias.

    L1 and L2 regularization shrink the weights towards 0, which eliminates redundant terms.
    """
    weights, bias = np.zeros(num_features), -1.0
    grad_sq_sum = np.full(num_features, 1e-9)
    bias_grad_sq_sum = 1e-9
    for _ in range(_FITTING_STEPS):
        logits = bias + np.bincount(rows, weights[columns] * values, len(labels))
        errors = (1 + np.tanh(logits / 2)) / 2 - labels
        grad = (
            np.bincount(columns, errors[rows] * values, num_features)
            + _L1_PENALTY
            + _L2_PENALTY * weights
        )
        grad_sq_sum = grad_sq_sum + grad**2
        bias_grad_sq_sum = bias_grad_sq_sum + errors.sum() ** 2
        weights = np.maximum(weights - grad / np.sqrt(grad_sq_sum), 0)
        bias = min(bias - errors.sum() / math.sqrt(bias_grad_sq_sum), -1.0)
    return weights.tolist(), float(bias)
