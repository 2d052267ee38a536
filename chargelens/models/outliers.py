"""Score providers as multivariate outliers in their specialty by volume, distinct codes, markup and price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.operators.joins import lookup_join_aggregate
from chargelens.operators.profiles import FEATURES
from chargelens.storage.scratch import materialize_if_large

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_SCORE_THRESHOLD = 18.47

_FEATURE_INDICES = range(len(FEATURES))
_LOWER_TRIANGLE = [(i, j) for i in _FEATURE_INDICES for j in range(i + 1)]


def compute_outlier_scores(
    features: DataFrame,
    providers: DataFrame,
    min_providers: int = 20,
    ridge: float = 0.01,
) -> DataFrame:
    """Compute each provider's squared Mahalanobis distance from its specialty's mean features.

    ``features`` is the output of `build_billing_features`. ``ridge`` is added to the variances so
    that a near-constant feature cannot dominate the score.
    """
    specialties = providers.select(c.NPI, c.SPECIALTY).where(F.isnotnull(c.SPECIALTY))
    profiles = materialize_if_large(features.join(specialties, c.NPI))
    specialty_stats = (
        profiles.groupBy(c.SPECIALTY)
        .agg(
            F.count("*").alias("specialty_providers"),
            *(F.avg(FEATURES[i]).alias(f"mean_{i}") for i in _FEATURE_INDICES),
            *(
                F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"cov_{i}{j}")
                for i, j in _LOWER_TRIANGLE
            ),
        )
        .where(F.col("specialty_providers") >= min_providers)
        .withColumns(_cholesky(ridge))
    )
    # With covariance = L L', solve L z = x - mean by forward substitution. The score is z's squared norm.
    whitened: list[Column] = []
    for i in _FEATURE_INDICES:
        residual = F.col(FEATURES[i]) - F.col(f"mean_{i}")
        for j, z_j in enumerate(whitened):
            residual -= F.col(f"l_{i}{j}") * z_j
        whitened.append(residual / F.col(f"l_{i}{i}"))
    score = sum(z * z for z in whitened)
    return (
        lookup_join_aggregate(profiles, specialty_stats, [c.SPECIALTY])
        .select(c.NPI, c.SPECIALTY, "specialty_providers", score.alias("outlier_score"))
        .withColumn("is_outlier", F.col("outlier_score") > OUTLIER_SCORE_THRESHOLD)
    )


def _cholesky(ridge: float) -> dict[str, Column]:
    lower: dict[tuple[int, int], Column] = {}
    for i, j in _LOWER_TRIANGLE:
        residual = F.col(f"cov_{i}{j}")
        for k in range(j):
            residual -= lower[i, k] * lower[j, k]
        lower[i, j] = F.sqrt(residual + ridge) if i == j else residual / lower[j, j]
    return {f"l_{i}{j}": entry for (i, j), entry in lower.items()}
