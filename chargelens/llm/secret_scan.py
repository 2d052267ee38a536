"""Credential detection in text using built-in Spark functions.

Regex rules match password assignments, access key ids and long hexadecimal strings. Any other long
token is scored by two character-level first-order Markov models, one for random strings and one for
ordinary identifiers, and is flagged as a secret if the log-likelihood ratio reaches a threshold.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.llm import spans
from chargelens.llm.corpus import DOC_ID, TEXT, update_char_counts, sanitized_text
from chargelens.llm.expressions import array_literal, let

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY = "AKIA[A-Z0-9]{12,}+"
_HEX = "[0-9a-f]{32,}+"
_TOKEN = "[A-Za-z0-9+/_-]{16,}+={0,2}"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
# Interpolation weight of the character-class backoff model in each transition probability.
_BACKOFF_WEIGHT = 0.2


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios of each character transition in random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats per character. Positive scores suggest it is random."""
        log_ratios = array_literal(self.log_ratios)

        def mean_log_ratio(bigrams: Column) -> Column:
            total = F.aggregate(
                bigrams, F.lit(0.0), lambda acc, bigram: acc + log_ratios[bigram]
            )
            return total / F.greatest(F.size(bigrams), F.lit(1))

        return let(_bigram_indices(token), mean_log_ratio)


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Train both Markov models on the ``token`` and ``is_random`` columns, ignoring rows with nulls.

    Only bigram counts are collected to the driver. With no samples, every token scores 0.
    """
    bigrams = samples.dropna(subset="is_random").select(
        "is_random", F.explode(_bigram_indices(F.col("token")))
    )
    counts = np.zeros((2, len(_ALPHABET) ** 2))
    for is_random, bigram, count in bigrams.groupBy(*bigrams.columns).count().collect():
        counts[int(is_random), bigram] = count
    identifier_probs, random_probs = (
        _transition_probabilities(row.reshape(len(_ALPHABET), -1)) for row in counts
    )
    return SecretModel(tuple(np.log(random_probs / identifier_probs).ravel().tolist()))


def find_secrets(
    docs: DataFrame, model: SecretModel, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and a sorted ``spans`` array for every row, including duplicates.

    Rule-based spans are always reported, and an assignment's span runs from its keyword to the end of
    its value. A token of 16 or more characters that contains a letter is reported as 'random' if its
    ``score`` is at least ``min_score``, unless it is already an access key or a hexadecimal string.
    Spans of different kinds may overlap. Null text has no spans.
    """
    return docs.select(DOC_ID, _detect_secret_spans(model, min_score).alias("spans"))


def redact_secrets(
    docs: DataFrame, model: SecretModel, min_score: float = 0.5
) -> DataFrame:
    """Replace each `find_secrets` span with a placeholder for its kind, such as '[ACCESS]', keeping all rows."""
    return update_char_counts(
        docs.withColumn(
            TEXT, spans.masked(F.col(TEXT), _detect_secret_spans(model, min_score))
        )
    )


def _detect_secret_spans(model: SecretModel, min_score: float) -> Column:
    def to_base_spans(matches: Column, kind: str) -> Column:
        return F.transform(
            matches,
            lambda match: spans.span(match, kind, True, F.lit(None).cast("double")),
        )

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], _ASSIGNMENT, 1))
            >= _MIN_ASSIGNED_CHARS
        )

    def needs_scoring(match: Column) -> Column:
        return match["value"].rlike("[A-Za-z]") & ~match["value"].rlike(
            f"^(?:{_ACCESS_KEY}|{_HEX})$"
        )

    def find_spans(text: Column) -> Column:
        scored_spans = F.transform(
            F.filter(spans.find_matches(text, _TOKEN), needs_scoring),
            lambda match: spans.span(
                match, "random", False, model.score(match["value"])
            ),
        )
        span_arrays = [
            to_base_spans(
                F.filter(spans.find_matches(text, _ASSIGNMENT), has_min_value_length),
                "assign",
            ),
            to_base_spans(spans.find_matches(text, _ACCESS_KEY), "access"),
            to_base_spans(spans.find_matches(text, _HEX), "hex"),
            F.filter(scored_spans, lambda span: span["score"] >= min_score),
        ]
        return spans.concat_and_sort(span_arrays, KINDS)

    return let(sanitized_text(), find_spans)


def _bigram_indices(token: Column) -> Column:
    """Return the flattened index of each character bigram, skipping characters outside the alphabet."""

    def to_bigrams(codes: Column) -> Column:
        bigrams = F.transform(
            codes, lambda code, index: F.get(codes, index - 1) * len(_ALPHABET) + code
        )
        return F.array_compact(bigrams)

    characters = F.regexp_extract_all(token, F.lit("[A-Za-z0-9+/_-]"), 0)
    return let(
        F.transform(characters, lambda char: F.position(char, F.lit(_ALPHABET)) - 1),
        to_bigrams,
    )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return a transition matrix whose rows sum to 1. Unseen bigrams back off to their character classes."""
    classes = np.array(
        [
            [char in char_class for char_class in _CHARACTER_CLASSES]
            for char in _ALPHABET
        ],
        float,
    )
    class_counts = classes.T @ counts @ classes + classes.sum(0)
    backoff_probs = (
        classes
        @ (class_counts / class_counts.sum(1, keepdims=True) / classes.sum(0))
        @ classes.T
    )
    bigram_probs = (counts + backoff_probs) / (counts.sum(1, keepdims=True) + 1)
    return (1 - _BACKOFF_WEIGHT) * bigram_probs + _BACKOFF_WEIGHT * backoff_probs
