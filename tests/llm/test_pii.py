"""Tests for PII detection and redaction. All names, addresses and numbers are fictitious."""

import random

import numpy as np
import pytest

from chargelens.llm import label_model
from chargelens.llm.pii import find_pii, fit_pii_model, redact_pii
from tests.llm import brute_force
from tests.llm.builders import documents

FRAGMENTS = [
    *"a Z 0 1 25 255 256 0255 . . . - - @ @ + ( ) _ % é 𝐀 \n".split(" "),
    *(
        " ",
        " ",
        "b@c.de",
        "1.2.3.4",
        "4111111111111111",
        "4111 1111 1111 1111",
        "+44 20 7946",
        "000000",
    ),
]
EXPECTED_REDACTIONS = {
    "Write to jo@mail.example, or call +1 (202) 555-0143.": "Write to [EMAIL], or call [PHONE].",
    "﻿𝐀 10.0.0.1﻿ é 4111-1111-1111-1111": "﻿𝐀 [IP]﻿ é [CARD]",
    "4111111111111111@10.0.0.1 twice": "[EMAIL] twice",
    "Dear John Smith, thank you.": "Dear [NAME], thank you.",
    "We met Dr. Qorin Vex there.": "We met Dr. [NAME] there.",
    "My phone is (202) 555-0143 now": "My phone is [PHONE] now",
    "ask jo [at] mail [dot] org today": "ask [EMAIL] today",
    "SSN 219-09-9999, born 1980-02-03": "SSN [NATIONAL_ID], born [BIRTH_DATE]",
    "pay to DE89 3704 0044 0532 0130 00 soon": "pay to [ACCOUNT] soon",
    "Who lives at 12 Elm Street?": "Who lives at [ADDRESS]?",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "The Quick Brown Fox saw the Grand Canal on 2020-02-03.",
    "order 4111111111111112 of 2025550143 parts, build 300.1.1.1",
    "Anna Anna Anna Anna",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(documents(spark, [*EXPECTED_REDACTIONS, *NON_PII_TEXTS]))


def test_base_spans_match_reference_on_random_and_adversarial_texts(spark, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += [
        "a@b.c+d@e.f",
        "7" * 5000,
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "1.1.1.1 " * 3000,
    ]
    for doc_id, spans in find_pii(documents(spark, texts), model).collect():
        base_spans = [
            (span.kind, span.start, span.end) for span in spans if span.is_base
        ]
        assert base_spans == brute_force.find_rule_spans(
            texts[doc_id], brute_force.PII_RULES
        )


def test_classifier_adds_spans_without_false_positives(spark, model):
    redacted_df = redact_pii(
        documents(spark, [*EXPECTED_REDACTIONS, *NON_PII_TEXTS]), model
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *EXPECTED_REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]


def test_conflicting_labeling_function_is_downweighted(spark, model):
    conflicting_texts = ["The version Smith University Library"] * 300 + [
        "Dr. Maria Qorin said so"
    ] * 300
    retrained = fit_pii_model(documents(spark, conflicting_texts))
    assert (
        retrained.accuracies["gazetteer_family_name"]
        < 0.6
        < 0.9
        < retrained.accuracies["gazetteer_given_name"]
    )
    assert (
        retrained.weights["gazetteer_family_name"]
        < model.weights["gazetteer_family_name"]
    )


def test_expectation_maximisation_recovers_simulated_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    y_true = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < accuracies, y_true, -y_true) * (
        rng.random((50_000, 4)) < 0.6
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = label_model.estimate_accuracies(patterns, counts, np.full(4, 0.9))
    assert estimated == pytest.approx(accuracies, abs=0.02)
