"""Streaming jobs that monitor incoming lines for outliers, missing keys and late arrivals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chargelens import columns as c
from chargelens.operators import peers, scoring
from chargelens.operators.joins import lookup_join, prune_lookup_table
from chargelens.operators.standardize import (
    clean_text_fields,
    is_loadable,
    get_loadable_lines,
)
from chargelens.rules import MARKUP_RULE, UPCODING_RULE, MarkupRule, UpcodingRule
from chargelens.sources.tables import build_raw_schema
from chargelens.storage.scratch import is_small, materialize, with_scratch_cleanup
from chargelens.streaming.job import StreamJob
from chargelens.streaming.keyed_table import KeyedTable

_LATE_AFTER_SECONDS = 24 * 60 * 60
_ALERT_COLUMNS = (
    f"{c.NPI} string, {c.SPECIALTY} string, {c.CODE} string, received_day date, {c.MARKUP} double, "
    f"{c.BASELINE} double, {c.PEER_COUNT} bigint, {c.MARKUP_POINTS} int"
)


class MarkupAlerts(StreamJob):
    """Appends an alert for each incoming line that the markup rule flags against static benchmarks.

    Known providers use their stored specialty, even if null; unknown providers use the line's specialty.
    """

    FEED_SCHEMA = build_raw_schema(c.SPECIALTY, c.SUBMITTED, c.ALLOWED, c.RECEIVED_AT)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        providers: DataFrame,
        benchmarks: DataFrame,
        rule: MarkupRule = MARKUP_RULE,
    ) -> None:
        super().__init__(spark, folder)
        self.providers = providers
        self.benchmarks = benchmarks
        self.rule = rule

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        lines = peers.filter_priced_lines(
            get_loadable_lines(feed, keep=[c.RECEIVED_AT])
        )
        return {"alerts": self._append_batches("alerts", lines, self.score)}

    def alerts(self) -> DataFrame:
        return self._appended("alerts", _ALERT_COLUMNS)

    def score(self, batch_df: DataFrame) -> DataFrame:
        """Return the alerts for a batch of priced lines, joining only the providers in that batch."""
        received_day = F.to_date(c.RECEIVED_AT).alias("received_day")
        lines = batch_df.select(c.NPI, *c.PEER_KEY, received_day, c.MARKUP)
        if not is_small(self.providers):
            lines = materialize(lines, "batch")
        # Wrap the specialty in a struct to distinguish a stored null from an unmatched provider.
        lookup_df = self.providers.select(c.NPI, F.struct(c.SPECIALTY).alias("stored"))
        specialty = F.coalesce("stored", F.struct(c.SPECIALTY))[c.SPECIALTY]
        joined_df = lookup_join(
            lines, prune_lookup_table(lookup_df, lines, [c.NPI]), [c.NPI], "left"
        )
        return (
            scoring.score_markups(
                joined_df.withColumn(c.SPECIALTY, specialty), self.benchmarks, self.rule
            )
            .where(c.FLAGGED)
            .select(
                *lines.columns,
                c.BASELINE,
                c.PEER_COUNT,
                F.lit(self.rule.points).alias(c.MARKUP_POINTS),
            )
        )


class UpcodingMonitor(StreamJob):
    """Maintains a watch list of providers flagged by the upcoding rule at the end of any day.

    Volumes are stored per provider and day, so late data can still change or clear the first flagged day.
    """

    FEED_SCHEMA = build_raw_schema(c.SERVICES, c.RECEIVED_AT)

    def __init__(
        self, spark: SparkSession, folder: str, rule: UpcodingRule = UPCODING_RULE
    ) -> None:
        super().__init__(spark, folder)
        self.rule = rule
        self._days = KeyedTable(spark, f"{folder}/daily_volumes", [c.NPI, "day"])
        self._verdicts = KeyedTable(spark, f"{folder}/verdicts", [c.NPI])

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        lines = get_loadable_lines(feed, keep=[c.RECEIVED_AT])
        dated_lines = lines.withColumn("day", F.to_date(c.RECEIVED_AT))
        daily_volumes = scoring.compute_visit_volumes(
            dated_lines, [c.NPI, "day"], self.rule
        )
        update_writer = daily_volumes.writeStream.outputMode("update")
        return {
            "verdicts": update_writer.foreachBatch(with_scratch_cleanup(self._reassess))
        }

    def watch_list(self) -> DataFrame:
        return self._verdicts.read().where(F.isnotnull("first_flagged_day"))

    def _reassess(self, updated_volumes: DataFrame, batch_id: int) -> None:
        """Upsert the daily volumes and re-evaluate the rule for only the providers in this batch."""
        affected_providers = self._days.upsert(updated_volumes).select(c.NPI).distinct()
        cumulative_window = Window.partitionBy(c.NPI).orderBy("day")
        top_visits = F.sum(c.TOP_VISITS)
        all_visits = F.sum(c.ALL_VISITS)
        self._verdicts.upsert(
            self._days.read(only=affected_providers)
            .withColumn(
                c.FLAGGED,
                self.rule.fires(
                    top_visits.over(cumulative_window),
                    all_visits.over(cumulative_window),
                ),
            )
            .groupBy(c.NPI)
            .agg(
                F.min(F.when(F.col(c.FLAGGED), F.col("day"))).alias(
                    "first_flagged_day"
                ),
                top_visits.alias(c.TOP_VISITS),
                all_visits.alias(c.ALL_VISITS),
                self.rule.fires(top_visits, all_visits).alias("still_flagged"),
            )
        )


class DailyIntake(StreamJob):
    """Counts total lines, late lines and lines with missing keys per publication day and state."""

    FEED_SCHEMA = build_raw_schema(c.PUBLISHED_AT, c.RECEIVED_AT)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/days", ["published_day", "state"])

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        published_at = F.coalesce(c.PUBLISHED_AT, c.RECEIVED_AT)
        delay_seconds = (F.col(c.RECEIVED_AT) - published_at).cast("decimal(24, 6)")
        daily_metrics = (
            clean_text_fields(feed, keep=(c.PUBLISHED_AT, c.RECEIVED_AT))
            .groupBy(
                F.to_date(published_at).alias("published_day"),
                F.coalesce(c.STATE, F.lit(c.UNKNOWN)).alias("state"),
            )
            .agg(
                F.count("*").alias("lines"),
                F.count_if(delay_seconds > _LATE_AFTER_SECONDS).alias("late_lines"),
                F.count_if(~is_loadable()).alias("keyless_lines"),
                F.max(F.floor(delay_seconds).cast("long")).alias("max_delay_seconds"),
            )
        )
        return {"days": self.table.writer(daily_metrics)}
