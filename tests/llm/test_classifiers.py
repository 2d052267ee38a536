"""Tests for the toxicity and language classifiers, using synthetic words and languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargelens.frames import create_status_df
from chargelens.llm import language, toxicity
from chargelens.llm.learning import balanced_sample, bounded_sample
from tests.llm.builders import documents, prose

INSULTS = ["grumblewort", "snarg", "flörp", "dunderpate"]


def test_detects_single_toxic_sentence_in_short_and_long_texts(spark):
    rng = random.Random(0)
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    texts = [
        " ".join(
            f"{prose(3 * doc_id + part, 40)} {rng.choice(INSULTS) * toxic}"
            for part in range(3)
        )
        for doc_id, toxic in label_rows
    ]
    labels = create_status_df(
        spark, [*label_rows, (None, 1), (1, None), (999, 1)], "doc_id long, toxic int"
    )
    model = toxicity.fit_toxicity_model(documents(spark, texts), labels)

    insult = " You SNARG, you “flörp”, you dunderpate!"
    long_text = prose(-5000, 20_000)
    test_df = documents(
        spark,
        [prose(5001, 100) + insult, long_text + insult, long_text, "snarge", "…", None],
    )
    scores = [
        row.score for row in sorted(toxicity.score_toxicity(test_df, model).collect())
    ]
    assert min(scores[:2]) > 0.7 and max(scores[2:]) < 0.5 and scores[4:] == [0, 0]
    assert sorted(
        row.doc_id for row in toxicity.drop_toxic(test_df, model).collect()
    ) == [2, 3, 4, 5]


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, label):
    docs = documents(spark, [prose(seed, 30) for seed in range(20)])
    model = toxicity.fit_toxicity_model(
        docs, docs.select("doc_id", F.lit(label).alias("toxic"))
    )
    assert {
        round(row.score) for row in toxicity.score_toxicity(docs, model).collect()
    } == {label}


def test_predicts_dominant_language(spark):
    alphabets = {"latin": "abcdef", "mixed": "defghi", "greek": "αβγδεζ"}
    rows = [
        (prose(seed, 30, alphabets[lang]), lang)
        for seed in range(30)
        for lang in alphabets
    ]
    train_df = create_status_df(
        spark, [*rows, (None, "none"), ("abc", None)], "text string, lang string"
    )
    model = language.fit_language_model(train_df, steps=100)
    assert model.languages == ("greek", "latin", "mixed")

    mostly_greek = (
        f"{prose(90, 500, alphabets['latin'])} {prose(91, 3000, alphabets['greek'])}"
    )
    texts = [prose(92, 10, alphabets["mixed"]), "cab", mostly_greek, "12 + 3", "", None]
    predictions = sorted(
        language.identify_languages(documents(spark, texts), model).collect()
    )
    assert [row.language for row in predictions] == [
        "mixed",
        "latin",
        "greek",
        "und",
        "und",
        "und",
    ]
    assert [row.score for row in predictions[3:]] == [0, 0, 0]


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = language.Network(
        *(param.astype(float) for param in language.init_network(rng, 3, 2))
    )
    starts = np.array([0, 100, 200])
    targets = np.array([0, 2, 1])
    ngrams = language.extract_byte_ngrams(
        rng.integers(256, size=300, dtype=np.uint8), starts, starts + [100, 9, 50]
    )

    def compute_loss(weights: language.Network) -> float:
        _, logits = weights.classify(weights.convolve(ngrams))
        return np.mean(np.log(np.exp(logits).sum(axis=1)) - logits[range(3), targets])

    for name, gradient in network.gradient(ngrams, targets)._asdict().items():
        param = getattr(network, name)
        perturbation = (
            1e-7
            * rng.normal(size=param.shape)
            * (param != 0 if name == "filters" else 1)
        )
        loss_delta = compute_loss(
            network._replace(**{name: param + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(10_000).select(
        "id", F.when(F.col("id") > 0, F.col("id") <= 7).alias("is_rare")
    )
    first, second = (
        sorted(balanced_sample(df.repartition(n), "is_rare", 100).collect())
        for n in (1, 5)
    )
    assert first == second and bounded_sample(df, 100).count() == 100
    assert [row[1:] for row in first] == [(True, 1.0)] * 7 + [(False, 9992 / 50)] * 50
