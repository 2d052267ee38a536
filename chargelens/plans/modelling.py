"""Jobs that fit models to the stored facts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.functions.cleaning import clean_text
from chargelens.models.clusters import cluster_providers
from chargelens.models.effects import fit_markup_effects
from chargelens.models.expected_markup import EXPECTED, MarkupModel
from chargelens.models.outliers import compute_outlier_scores
from chargelens.models.specialties import PREDICTED_SPECIALTY, SpecialtyModel
from chargelens.operators.profiles import (
    build_billing_features,
    collect_code_sets,
    with_log_markup,
)
from chargelens.operators.star import with_providers, with_state
from chargelens.plans.inputs import DataFolder
from chargelens.storage.scratch import materialize


def provider_markup_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's overall markup effect, controlling for procedure mix."""
    return fit_markup_effects(DataFolder(spark, data_dir).facts)


def billing_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers by billing profile, as an alternative way to define peer groups."""
    return cluster_providers(build_billing_features(DataFolder(spark, data_dir).facts))


def provider_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each provider's billing profile deviates from the norm for its specialty."""
    data = DataFolder(spark, data_dir)
    return compute_outlier_scores(build_billing_features(data.facts), data.providers)


def expected_markup_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an expected markup model that also covers lines with few peers; predict on held-out providers."""
    data = DataFolder(spark, data_dir)
    lines = with_state(
        with_providers(with_log_markup(data.facts), data.providers, "left"),
        data.geography,
    )
    model = MarkupModel.fit(lines.where(~_is_held_out()))
    residual = F.col("log_markup") - F.col(EXPECTED)
    return model.predict(lines.where(_is_held_out())).select(
        c.FACT_ID, "log_markup", EXPECTED, residual.alias("residual")
    )


def specialty_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a specialty for providers missing one and for held-out providers.

    Providers without a specialty are excluded from peer scoring.
    """
    data = DataFolder(spark, data_dir)
    has_specialty = clean_text(c.SPECIALTY).isNotNull()
    split = (
        F.when(~has_specialty, "unknown")
        .when(_is_held_out(), "test")
        .otherwise("train")
    )
    labels = data.providers.select(
        c.NPI,
        split.alias("split"),
        F.when(has_specialty, F.col(c.SPECIALTY)).alias("actual_specialty"),
    )
    profiles = materialize(labels.join(collect_code_sets(data.facts), c.NPI))
    is_train = F.col("split") == "train"
    model = SpecialtyModel.fit(
        profiles.where(is_train).withColumnRenamed("actual_specialty", c.SPECIALTY)
    )
    return model.predict(profiles.where(~is_train)).select(
        *labels.columns, PREDICTED_SPECIALTY, "confidence"
    )


def _is_held_out() -> Column:
    """Return a predicate that selects about 20% of providers as the test set, by NPI check digit."""
    return F.substring(c.NPI, -1, 1).isin("0", "1")
