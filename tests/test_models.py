"""Check the models against closed-form solutions and by their accuracy on held-out providers."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from chargelens import columns as c
from chargelens.models.clusters import cluster_providers
from chargelens.models.effects import fit_markup_effects
from chargelens.models.expected_markup import EXPECTED, MarkupModel
from chargelens.models.outliers import compute_outlier_scores
from chargelens.models.specialties import PREDICTED_SPECIALTY, SpecialtyModel
from chargelens.operators.profiles import FEATURES, build_billing_features
from chargelens.plans import modelling
from tests.builders import make_fact, make_fact_table, make_provider_table, table
from tests.comparing import assert_same_rows

PROFILE_SCHEMA = f"{c.NPI} string, {c.SPECIALTY} string, codes array<string>"
INVALID_FACTS = [
    make_fact(npi="odd", submitted=0),
    make_fact(npi="odd", allowed=-1),
    make_fact(npi="odd", allowed=None),
]


@pytest.fixture(scope="module")
def facts() -> list[dict]:
    """Return facts for 60 providers, skewed so that one has a third of the rows."""
    rng = random.Random(9)
    npi_code_pairs = [(f"p{n % 60}", f"c{rng.randrange(12)}") for n in range(400)] + [
        ("p0", "c0")
    ] * 200
    return [
        make_fact(
            npi=npi,
            code=code,
            services=rng.randint(11, 300),
            submitted=rng.lognormvariate(5 + len(npi) + len(code), 0.5),
            allowed=rng.uniform(20, 200),
        )
        for npi, code in npi_code_pairs
    ]


def compute_features(facts: list[dict]) -> pd.DataFrame:
    lines = pd.DataFrame(facts).assign(
        markup=lambda df: df[c.SUBMITTED] / df[c.ALLOWED]
    )
    aggregations = {
        c.SERVICES: "sum",
        c.CODE: "nunique",
        "markup": "mean",
        c.ALLOWED: "mean",
    }
    return np.log(lines.groupby(c.NPI).agg(aggregations))


def compute_centroid_distances(clustered: pd.DataFrame) -> pd.DataFrame:
    features = clustered[list(FEATURES)]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(clustered.cluster_id).mean()
    return pd.DataFrame(
        {
            key: ((z_scores - centroid) ** 2).sum(axis=1)
            for key, centroid in centroids.iterrows()
        }
    )


def test_effects_match_closed_form_ridge_solution(spark, facts):
    lines = pd.DataFrame(facts)
    design = pd.concat(
        [pd.get_dummies(lines[key], dtype=float) for key in (c.NPI, c.CODE)], axis=1
    )
    target = np.log(lines[c.SUBMITTED] / lines[c.ALLOWED])
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (target - target.mean()))

    actual = (
        fit_markup_effects(make_fact_table(spark, facts + INVALID_FACTS))
        .toPandas()
        .set_index("effect_key")
    )
    assert actual.lines.to_dict() == design.sum().to_dict()
    assert actual.markup_factor[design.columns].values == pytest.approx(
        np.exp(effects), rel=6e-4
    )
    assert Counter(actual.effect_kind) == {"provider": 60, "procedure": 12}


def test_outlier_scores_are_squared_mahalanobis_distances(spark, facts):
    specialties = {
        f"p{n}": " " if n < 20 else "Skin" if n < 45 else "Few" for n in range(59)
    }
    providers_df = make_provider_table(
        spark, specialties | {"p59": None, "odd": "Skin"}
    )
    features = compute_features(facts)
    expected = []
    for specialty, group in features.groupby(features.index.map(specialties)):
        inverse_cov = np.linalg.inv(group.cov(ddof=0) + 0.01 * np.eye(4))
        for npi, deviation in (
            (group - group.mean()).iterrows() if len(group) >= 20 else ()
        ):
            score = float(deviation @ inverse_cov @ deviation)
            expected.append((npi, specialty, len(group), score, score > 18.47))
    scores_df = compute_outlier_scores(
        build_billing_features(make_fact_table(spark, facts + INVALID_FACTS)),
        providers_df,
    )
    assert_same_rows(scores_df.collect(), expected)


def test_clusters_are_compact_and_converged(spark, data_dir):
    clustered = modelling.billing_profile_clusters(spark, data_dir).toPandas()
    distances = compute_centroid_distances(clustered)
    assigned_distances = [
        distances.at[idx, cluster_id]
        for idx, cluster_id in clustered.cluster_id.items()
    ]
    assert set(clustered.cluster_id) == set(range(8))
    assert clustered.sq_distance.values == pytest.approx(assigned_distances)
    assert clustered.sq_distance.mean() < 1.6
    assert (distances.idxmin(axis=1) == clustered.cluster_id).mean() > 0.98


def test_clusters_do_not_depend_on_row_order(spark, facts):
    def run_clustering(df):
        return cluster_providers(build_billing_features(df)).collect()

    clustered = run_clustering(make_fact_table(spark, facts + INVALID_FACTS))
    assert_same_rows(
        clustered, run_clustering(make_fact_table(spark, facts[::-1]).repartition(5))
    )
    assert_same_rows(
        [row[:5] for row in clustered], compute_features(facts).itertuples(name=None)
    )


def test_identical_providers_form_one_cluster(spark):
    facts_df = make_fact_table(
        spark, [make_fact(npi=str(n), submitted=0.1) for n in range(3)]
    )
    clustered_df = cluster_providers(build_billing_features(facts_df))
    assert clustered_df.select("cluster_id", "sq_distance").collect() == [(0, 0.0)] * 3


def test_expected_markup_beats_mean_baseline_on_held_out_providers(spark, data_dir):
    held_out = modelling.expected_markup_model(spark, data_dir).toPandas()
    stored_facts = pd.read_parquet(f"{data_dir}/stored_facts.parquet")
    valid_facts = stored_facts[
        (stored_facts[c.SUBMITTED] > 0) & (stored_facts[c.ALLOWED] > 0)
    ]
    assert sorted(held_out.fact_id) == sorted(
        valid_facts.fact_id[valid_facts[c.NPI].str[-1] < "2"]
    )
    assert held_out.residual.values == pytest.approx(
        held_out.log_markup - held_out[EXPECTED]
    )
    assert np.sqrt((held_out.residual**2).mean()) < 0.8 * held_out.log_markup.std()


def test_unseen_categories_fall_back_to_mean_markup(spark):
    schema = "kind string, log_markup double"
    test_df = table(spark, [("a", 9.0), ("new", 9.0), (None, 9.0)], schema)
    model = MarkupModel.fit(table(spark, [("a", 3.0), ("b", 1.0)], schema), {"kind": 1})
    assert dict(model.predict(test_df).select("kind", EXPECTED).collect()) == {
        "a": 2.5,
        "new": 2,
        None: 2,
    }
    untrained_model = MarkupModel.fit(table(spark, [], schema), {"kind": 1})
    assert untrained_model.predict(test_df).select(EXPECTED).collect() == [(0.0,)] * 3


def test_specialty_model_beats_majority_class_baseline(spark, data_dir):
    predictions = modelling.specialty_imputation(spark, data_dir).toPandas()
    test_set, unlabelled = (
        predictions[predictions.split == split] for split in ("test", "unknown")
    )
    assert len(test_set) + len(unlabelled) == len(predictions)
    assert len(unlabelled) and unlabelled.actual_specialty.isna().all()
    assert predictions.confidence.between(0, 1).all()
    accuracy = (test_set[PREDICTED_SPECIALTY] == test_set.actual_specialty).mean()
    assert accuracy > test_set.actual_specialty.value_counts(normalize=True).max() + 0.4


def test_unseen_codes_fall_back_to_most_frequent_specialty(spark):
    train_rows = [
        ("1", "Skin", ["a"]),
        ("2", "Heart", ["b", "c"]),
        ("3", "Heart", ["b"]),
    ]
    test_df = table(
        spark, [("4", "Heart", ["a", "new"]), ("5", "Skin", ["new"])], PROFILE_SCHEMA
    )
    rows = sorted(
        SpecialtyModel.fit(table(spark, train_rows, PROFILE_SCHEMA))
        .predict(test_df)
        .collect()
    )
    assert [row[PREDICTED_SPECIALTY] for row in rows] == ["Skin", "Heart"]
    assert rows[1].confidence == pytest.approx(2 / 3)
    untrained_predictions_df = SpecialtyModel.fit(
        table(spark, [], PROFILE_SCHEMA)
    ).predict(test_df)
    assert (
        untrained_predictions_df.select(PREDICTED_SPECIALTY, "confidence").collect()
        == [(None, None)] * 2
    )
