"""Check jobs with no SQL equivalent against brute-force results or error bounds."""

import re

import numpy as np
import pandas as pd
import pytest

from chargelens import columns as c
from chargelens.functions.legacy_names import CURRENT_NAMES
from chargelens.plans import benchmarks, health, modelling, targeting
from chargelens.plans.common_sql import FACTS, SCORED
from tests.comparing import assert_same_rows, connect
from tests.test_models import compute_centroid_distances, compute_features


@pytest.fixture(scope="module", params=["odd_dir", "data_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_to_pandas(folder: str, sql: str) -> pd.DataFrame:
    cursor = connect(folder).execute(sql)
    return pd.DataFrame(
        cursor.fetchall(), columns=[column[0] for column in cursor.description]
    )


@pytest.fixture(scope="module")
def scored(folder) -> pd.DataFrame:
    return query_to_pandas(
        folder,
        f"WITH {SCORED} SELECT npi, specialty, code, markup, flagged FROM scored",
    )


@pytest.fixture(scope="module")
def charged(folder) -> pd.DataFrame:
    sql = "SELECT npi, code, ln(submitted / allowed) AS y FROM facts WHERE submitted > 0 AND allowed > 0"
    return query_to_pandas(folder, f"WITH {FACTS} {sql}")


def test_clipped_benchmarks(spark, folder, scored):
    expected = []
    for key, values in scored.groupby(["specialty", "code"]).markup:
        inliers, clip_rounds = values.to_numpy(), 0
        while not (
            is_inlier := abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9
        ).all():
            inliers = inliers[is_inlier]
            clip_rounds = clip_rounds + 1
        if len(values) >= 10:
            expected.append(
                (
                    *key,
                    len(values),
                    values.mean(),
                    len(inliers),
                    inliers.mean(),
                    clip_rounds,
                )
            )
    assert_same_rows(benchmarks.clipped_benchmarks(spark, folder).collect(), expected)


def test_approx_peer_quantiles(spark, folder, scored):
    groups = {
        key: values.to_numpy()
        for key, values in scored.groupby(["specialty", "code"]).markup
    }
    rows = benchmarks.approx_peer_quantiles(spark, folder).collect()
    assert {row[:2]: row.peer_count for row in rows} == {
        key: len(groups[key]) for key in groups
    }
    for row in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert (groups[row[:2]] < estimate).sum() <= (
                quantile + 0.005
            ) * row.peer_count + 1
            assert (groups[row[:2]] <= estimate).sum() >= (
                quantile - 0.005
            ) * row.peer_count - 1


def test_audit_sample(spark, folder, scored):
    strata = {
        key: sorted(set(npis))
        for key, npis in scored[scored.flagged].groupby("specialty").npi
    }
    rows = targeting.audit_sample(spark, folder).collect()
    assert len(rows) == sum(-(-len(npis) // 20) for npis in strata.values())
    relative_ranks = [
        (strata[row[0]].index(row[c.NPI]) + 0.5) / row.stratum_size for row in rows
    ]
    assert abs(np.mean(relative_ranks) - 0.5) <= 1.5 / len(rows) ** 0.5


def test_legacy_name_impact(spark, folder):
    definitions = (
        connect(folder)
        .execute("SELECT object_name, sql_text FROM schema_objects")
        .fetchall()
    )
    tokens = {name: set(re.findall(r"\w+", text or "")) for name, text in definitions}
    frontier = {name: name for name in tokens if tokens[name] & CURRENT_NAMES.keys()}
    visited, depth = {}, 0
    while frontier:
        visited |= {name: (depth, root) for name, root in frontier.items()}
        dependencies = {
            name: tokens[name] & frontier.keys()
            for name in tokens.keys() - visited.keys()
        }
        frontier = {
            name: min(map(frontier.get, parents))
            for name, parents in dependencies.items()
            if parents
        }
        depth += 1
    assert_same_rows(
        health.legacy_name_impact(spark, folder).collect(), visited.items()
    )


def test_provider_markup_effects(spark, folder, charged):
    (npi_idx, npis), (code_idx, codes) = pd.factorize(charged.npi), pd.factorize(
        charged.code
    )
    y, code_effects = (charged.y - charged.y.mean()).to_numpy(), np.zeros(len(codes))
    for _ in range(500):
        npi_effects = np.bincount(npi_idx, y - code_effects[code_idx]) / (
            np.bincount(npi_idx) + 5
        )
        code_effects = np.bincount(code_idx, y - npi_effects[npi_idx]) / (
            np.bincount(code_idx) + 5
        )
    expected = {
        ("provider", npi): np.exp(effect) for npi, effect in zip(npis, npi_effects)
    }
    expected |= {
        ("procedure", code): np.exp(effect) for code, effect in zip(codes, code_effects)
    }
    rows = modelling.provider_markup_effects(spark, folder).collect()
    assert {row[:2]: row.markup_factor for row in rows} == pytest.approx(
        expected, rel=1e-3
    )


def test_provider_outlier_scores(spark, folder):
    facts = pd.read_parquet(f"{folder}/stored_facts.parquet")
    features = compute_features(
        facts[(facts[[c.SUBMITTED, c.ALLOWED, c.SERVICES]] > 0).all(axis=1)]
    )
    specialties = pd.read_parquet(f"{folder}/stored_providers.parquet").set_index(
        c.NPI
    )[c.SPECIALTY]
    expected = {}
    for _, group in features.groupby(features.index.map(specialties)):
        if len(group) >= 20:
            deviations = (group - group.mean()).to_numpy()
            solution = np.linalg.solve(
                group.cov(ddof=0) + 0.01 * np.eye(4), deviations.T
            ).T
            expected |= dict(zip(group.index, (deviations * solution).sum(axis=1)))
    rows = modelling.provider_outlier_scores(spark, folder).collect()
    assert {row[c.NPI]: row.outlier_score for row in rows} == pytest.approx(expected)


def test_billing_profile_clusters(spark, folder):
    clustered = modelling.billing_profile_clusters(spark, folder).toPandas()
    nearest_centroid_rate = (
        compute_centroid_distances(clustered).idxmin(axis=1) == clustered.cluster_id
    ).mean()
    assert clustered.sq_distance.mean() <= 1.8 and nearest_centroid_rate >= 0.95


def test_expected_markup_model(spark, folder, charged):
    predictions = modelling.expected_markup_model(spark, folder).toPandas()
    train_set = charged[~charged.npi.str[-1].isin(["0", "1"])]
    rmse_ratio = np.linalg.norm(predictions.residual) / np.linalg.norm(
        predictions.log_markup - train_set.y.mean()
    )
    assert len(predictions) == len(charged) - len(train_set)
    assert len(train_set) < 5000 or rmse_ratio <= 0.92


def test_specialty_imputation(spark, folder):
    providers = query_to_pandas(
        folder,
        f"WITH {FACTS} SELECT DISTINCT npi, specialty FROM facts WHERE has_provider",
    )
    labelled = providers[providers.specialty.fillna("").str.strip(" ") != ""]
    train_set = labelled[~labelled.npi.str[-1].isin(["0", "1"])]
    predictions = modelling.specialty_imputation(spark, folder).toPandas()
    assert set(predictions[c.NPI]) == set(providers.npi) - set(train_set.npi)
    assert set(predictions.predicted_specialty) <= set(train_set.specialty)
    test_set = predictions[predictions.split == "test"]
    accuracy = (test_set.predicted_specialty == test_set.actual_specialty).mean()
    baseline_accuracy = (
        test_set.actual_specialty == train_set.specialty.mode()[0]
    ).mean()
    assert len(train_set) < 1000 or accuracy >= baseline_accuracy + 0.3
