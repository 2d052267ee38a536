"""Finding and masking personal data by weak supervision, in Spark's own functions.

Patterns propose candidate spans, and regex, gazetteer and context labelers vote on each. One pass
over the corpus counts the combinations of votes and features. From those counts,
expectation-maximisation estimates each labeler's reliability, and a logistic span classifier is
trained on the resulting soft labels. The classifier is compiled back into a column expression.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.llm import label_model, spans
from chargelens.llm.corpus import DOC_ID, TEXT, update_char_counts, sanitized_text
from chargelens.llm.expressions import array_literal, let
from chargelens.llm.learning import fit_logistic, logit
from chargelens.llm.pii_labelers import KINDS, LABELERS, RECOGNIZERS, PatternRecognizer
from chargelens.session import built_once

# Candidate features that the classifier uses in addition to the labeler votes.
_CANDIDATE_FEATURES = {
    **{
        f"is_{kind}": lambda candidate, kind=kind: candidate["kind"] == kind
        for kind in KINDS
    },
    "is_long": lambda candidate: F.length(candidate["value"]) > 30,
    "has_separators": lambda candidate: candidate["value"].rlike("[ ().-]"),
    "follows_colon": lambda candidate: candidate["before"].rlike(r":\s*$"),
    "opens_sentence": lambda candidate: candidate["before"].rlike(r"(?:^|[.!?\n])\s*$"),
}
FEATURES = (*LABELERS, *_CANDIDATE_FEATURES, "bias")


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler accuracies and the classifier weight for each feature in `FEATURES`."""

    accuracies: dict[str, float]
    weights: dict[str, float]


def fit_pii_model(docs: DataFrame, prior: float = 0.15) -> PiiModel:
    """Train a PII classifier on all candidate spans in ``docs``. No labels are required.

    ``prior`` is the probability that a candidate is PII when all labelers abstain. Only one row per
    feature combination is collected to the driver, so the collected size is bounded regardless of
    corpus size. With no candidates, the classifier weights votes by each labeler's prior accuracy.
    """
    features_df = docs.select(
        F.explode(_extract_candidates()["features"]).alias("features")
    )
    combinations = sorted(features_df.groupBy("features").count().collect())
    features = np.array([row["features"] for row in combinations], float).reshape(
        -1, len(FEATURES)
    )
    counts = np.array([row["count"] for row in combinations], float)

    votes = features[:, : len(LABELERS)]
    prior_accuracies = np.array([labeler.expected for labeler in LABELERS.values()])
    accuracies = label_model.estimate_accuracies(votes, counts, prior_accuracies)
    soft_labels = label_model.posterior(votes, accuracies, prior)
    prior_weights = np.concatenate(
        [logit(prior_accuracies), np.zeros(len(_CANDIDATE_FEATURES)), [logit(prior)]]
    )
    weights, _ = fit_logistic(features, soft_labels, counts, prior_weights, pull=1.0)
    return PiiModel(
        dict(zip(LABELERS, accuracies.tolist())), dict(zip(FEATURES, weights.tolist()))
    )


def find_pii(docs: DataFrame, model: PiiModel, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and a sorted array of PII ``spans`` for every row, including duplicates.

    Base spans are always reported: email addresses, IPv4 addresses, card numbers that pass the Luhn
    check and international phone numbers. Other candidates are included if their ``score`` is at least
    ``min_score``. Spans from different patterns may overlap. Null texts have no spans.
    """
    return docs.select(DOC_ID, _detect_pii_spans(model, min_score).alias("spans"))


def redact_pii(docs: DataFrame, model: PiiModel, min_score: float = 0.5) -> DataFrame:
    """Return all rows of ``docs`` with `find_pii` spans replaced by placeholders such as '[EMAIL]'."""
    return update_char_counts(
        docs.withColumn(
            TEXT, spans.masked(F.col(TEXT), _detect_pii_spans(model, min_score))
        )
    )


def _detect_pii_spans(model: PiiModel, min_score: float) -> Column:
    weights = array_literal(model.weights[name] for name in FEATURES)

    def score_candidate(candidate: Column) -> Column:
        terms = F.zip_with(
            candidate["features"], weights, lambda feature, weight: feature * weight
        )
        log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return spans.span(
            candidate,
            candidate["kind"],
            candidate["is_base"],
            1 / (1 + F.exp(-log_odds)),
        )

    scored = F.transform(_extract_candidates(), score_candidate)
    return spans.concat_and_sort(
        [F.filter(scored, lambda span: span["is_base"] | (span["score"] >= min_score))],
        KINDS,
    )


@built_once
def _extract_candidates() -> Column:
    """Return all recognizer matches in the text, each with a feature vector in `FEATURES` order."""

    def add_features(candidate: Column) -> Column:
        votes = (
            F.coalesce(labeler.vote(candidate), F.lit(0))
            for labeler in LABELERS.values()
        )
        features = (
            feature_fn(candidate).cast("int")
            for feature_fn in _CANDIDATE_FEATURES.values()
        )
        return candidate.withField("features", F.array(*votes, *features, F.lit(1)))

    def run_recognizers(text: Column) -> Column:
        group_matches = (
            F.when(
                prefilter(text),
                F.concat(*(_match_candidates(text, rec) for rec in group)),
            ).otherwise(F.array())
            for prefilter, group in RECOGNIZERS
        )
        return F.concat(*group_matches)

    return F.transform(let(sanitized_text(), run_recognizers), add_features)


def _match_candidates(text: Column, recognizer: PatternRecognizer) -> Column:
    def build_candidate(match: Column) -> Column:
        def annotate_match(is_valid: Column) -> Column:
            candidate = match.withField("kind", F.lit(recognizer.kind)).withField(
                "is_valid", is_valid
            )
            return candidate.withField(
                "is_base", is_valid if recognizer.is_base else F.lit(False)
            )

        validation_result = (
            recognizer.check(match["value"])
            if recognizer.check
            else F.lit(None).cast("boolean")
        )
        return let(validation_result, annotate_match)

    return F.transform(spans.find_matches(text, recognizer.pattern), build_candidate)
