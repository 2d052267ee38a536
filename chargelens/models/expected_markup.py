"""Model a line's expected markup from its place of service, specialty, procedure and location."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.operators.joins import lookup_join
from chargelens.storage.scratch import materialize, materialize_with_metrics

# Shrinkage per feature, in fitting order. A category with this many lines gets half of its observed
# effect. Locations need stronger shrinkage because their lines come from few providers.
SHRINKAGE = {c.PLACE: 5, c.SPECIALTY: 30, c.CODE: 5, "state": 100, c.ZIP: 100}

EXPECTED = "expected_log_markup"


@dataclass(frozen=True)
class MarkupModel:
    """Additive log-markup model: a global mean plus per-feature effects, stored as DataFrames of any size."""

    mean: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, lines: DataFrame, shrinkage: Mapping[str, float] = SHRINKAGE
    ) -> "MarkupModel":
        """Fit each feature's effects to the ``log_markup`` residuals left by the preceding features.

        The lines are scanned once; fitting runs on pre-aggregated sums per feature combination.
        """
        line_count = F.col("lines")
        aggregated, metrics = materialize_with_metrics(
            lines.groupBy(*shrinkage).agg(
                F.count("*").alias("lines"), F.sum("log_markup").alias("observed")
            ),
            mean=F.sum("observed") / F.sum("lines"),
        )
        model = cls(metrics["mean"] or 0.0, {})
        residual_sum = F.sum(F.col("observed") - line_count * F.col(EXPECTED))
        for feature, prior_count in shrinkage.items():
            effect = (residual_sum / (F.sum(line_count) + prior_count)).alias("effect")
            effects = materialize(
                model.predict(aggregated).groupBy(feature).agg(effect)
            )
            model = cls(model.mean, {**model.effects, feature: effects})
        return model

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add ``expected_log_markup``. Null or unseen feature values contribute no effect."""
        predicted = lines.withColumn(EXPECTED, F.lit(self.mean))
        for feature, effects in self.effects.items():
            adjusted = F.col(EXPECTED) + F.coalesce("effect", F.lit(0.0))
            predicted = lookup_join(predicted, effects, [feature], "left").select(
                *lines.columns, adjusted.alias(EXPECTED)
            )
        return predicted
