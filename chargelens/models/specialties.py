"""Predict a provider's specialty from the procedure codes it bills."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.functions.choosing import most_frequent
from chargelens.operators.joins import lookup_join_aggregate
from chargelens.storage.scratch import materialize

PREDICTED_SPECIALTY = "predicted_specialty"


@dataclass(frozen=True)
class SpecialtyModel:
    """Multinomial naive Bayes, stored as a sparse table of provider counts per specialty and code."""

    counts: DataFrame
    smoothing: float

    @classmethod
    def fit(cls, profiles: DataFrame, smoothing: float = 0.05) -> "SpecialtyModel":
        """Fit the model on `collect_code_sets` output labelled with a specialty."""
        counts = (
            profiles.select(
                c.SPECIALTY, F.posexplode("codes").alias("place", c.CODE)
            ).groupBy(*c.PEER_KEY)
            # Each provider has one code at index 0, so "firsts" sums to the specialty's provider count.
            .agg(
                F.count("*").alias("billers"),
                F.count_if(F.col("place") == 0).alias("firsts"),
            )
        )
        return cls(materialize(counts), smoothing)

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Add ``predicted_specialty`` and its probability, ``confidence``, to `collect_code_sets` output.

        Candidates are the specialties seen in training with any of the provider's codes. If there
        are none, the prediction falls back to the most frequent specialty.
        """
        billed_codes = profiles.select(
            c.NPI, F.size("codes").alias("size"), F.explode("codes").alias(c.CODE)
        )
        log_score = F.col("prior") + F.col("size") * F.col("unseen") + F.sum("gain")
        candidates = (
            lookup_join_aggregate(billed_codes, self._evidence(), [c.CODE])
            .select(c.NPI, "size", F.inline("evidence"))
            .groupBy(c.NPI, "size", c.SPECIALTY, "prior", "unseen")
            # Round so that floating-point summation order cannot affect tie-breaking.
            .agg(F.round(log_score, 9).alias("score"))
        )
        provider_window = Window.partitionBy(c.NPI)
        rank_window = provider_window.orderBy(F.desc("score"), c.SPECIALTY)
        top_candidates = (
            candidates.withColumns(
                {
                    "odds": F.exp(F.col("score") - F.first("score").over(rank_window)),
                    "rank": F.row_number().over(rank_window),
                }
            )
            .withColumn("probability", 1 / F.sum("odds").over(provider_window))
            .where(F.col("rank") == 1)
            .select(c.NPI, F.struct(c.SPECIALTY, "probability").alias("guess"))
        )
        prediction = F.coalesce("guess", self._commonest().scalar())
        return profiles.join(top_candidates, c.NPI, "left").select(
            *profiles.columns,
            prediction[c.SPECIALTY].alias(PREDICTED_SPECIALTY),
            prediction["probability"].alias("confidence"),
        )

    def _evidence(self) -> DataFrame:
        """Return, per code, the log-prior and log-likelihood terms of each specialty that bills it."""
        specialty_window = Window.partitionBy(c.SPECIALTY)
        vocab_size = self.counts.agg(F.count_distinct(c.CODE)).scalar()
        smoothed_total = F.col("all_billers") + vocab_size * self.smoothing
        log_terms = F.struct(
            c.SPECIALTY,
            F.ln("providers").alias("prior"),
            F.ln(self.smoothing / smoothed_total).alias("unseen"),
            F.log1p(F.col("billers") / self.smoothing).alias("gain"),
        )
        specialty_totals = {
            "providers": F.sum("firsts").over(specialty_window),
            "all_billers": F.sum("billers").over(specialty_window),
        }
        return (
            self.counts.withColumns(specialty_totals)
            .select(c.CODE, log_terms.alias("terms"))
            .groupBy(c.CODE)
            .agg(F.collect_list("terms").alias("evidence"))
        )

    def _commonest(self) -> DataFrame:
        provider_counts = self.counts.groupBy(c.SPECIALTY).agg(
            F.sum("firsts").alias("providers")
        )
        share = F.max("providers") / F.sum("providers")
        specialty = most_frequent(c.SPECIALTY, "providers")
        return provider_counts.agg(
            F.struct(specialty.alias(c.SPECIALTY), share.alias("probability"))
        )
