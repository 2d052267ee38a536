"""Tests for secret detection and redaction. All keys and passwords are fake, and most are randomly generated."""

import random
import string

import pytest

from chargelens.frames import create_status_df
from chargelens.llm.secret_samples import bootstrap_samples
from chargelens.llm.secret_scan import find_secrets, fit_secret_model, redact_secrets
from tests.llm import brute_force
from tests.llm.builders import documents

FRAGMENTS = [
    *"token TOKEN Api_Key apikey passwd ſecret secret".split(),
    *"= = : \" ' AKIA AKIA ABCD1234 Q é 𝐀 \t . - g".split(" "),
    *(" ", " ", "0123456789abcdef", "0123456789abcde", "hunter2"),
]
IDENTIFIERS = """
    getElementsByClassName AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_ATTEMPTS internationalization
    org/apache/spark/sql/functions calculate_shipping_weight annual-report-2024-final NullPointerException
    kubernetes_deployment_v2 Donaudampfschifffahrt
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(bootstrap_samples(documents(spark, [])))


def test_base_spans_match_reference_on_random_texts(spark, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(3000)]
    for doc_id, spans in find_secrets(documents(spark, texts), model).collect():
        base_spans = [
            (span.kind, span.start, span.end) for span in spans if span.is_base
        ]
        assert base_spans == brute_force.find_rule_spans(
            texts[doc_id], brute_force.SECRET_RULES
        )


def test_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        letters + string.digits
        for letters in (string.ascii_letters, string.ascii_uppercase, "ABCDEF")
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        for alphabet in alphabets * 100
    ]
    flagged_rows = (
        find_secrets(documents(spark, IDENTIFIERS + keys), model)
        .where("size(spans) > 0")
        .collect()
    )
    assert min(row.doc_id for row in flagged_rows) >= len(IDENTIFIERS)
    assert len(flagged_rows) >= 0.97 * len(keys)


def test_model_learns_from_custom_labels(spark):
    rows = [
        ("ab" * 50, True),
        ("aabb" * 25, False),
        ("bbbb", False),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    custom_model = fit_secret_model(
        create_status_df(spark, rows, "token string, is_random boolean")
    )
    docs = documents(spark, ["ab" * 10, "a" * 20])
    assert [
        len(row.spans) for row in sorted(find_secrets(docs, custom_model).collect())
    ] == [1, 0]


def test_redaction_merges_overlapping_spans(spark, model):
    text = f'set token = "{"0f" * 20}" for AKIA{"X" * 16}.'
    assert (
        redact_secrets(documents(spark, [text]), model).first().text
        == 'set [ASSIGN]" for [ACCESS].'
    )
