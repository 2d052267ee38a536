"""Streaming jobs that maintain a table incrementally.

Each job upserts the changed rows of an aggregation. The aggregations combine map-side and are
independent of arrival order, so hot keys and late data need no special handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chargelens import columns as c
from chargelens.frames import union_all
from chargelens.functions.choosing import min_struct
from chargelens.operators import peers
from chargelens.operators.facts import VERSION_ORDER, get_latest_versions
from chargelens.operators.standardize import get_loadable_lines
from chargelens.sources.tables import build_raw_schema
from chargelens.storage.scratch import materialize, with_scratch_cleanup
from chargelens.streaming.job import StreamJob
from chargelens.streaming.keyed_table import KeyedTable

_FIRST_SEEN = "first_seen_at"


class LatestLines(StreamJob):
    """Maintains the latest version of each service line, ignoring older versions that arrive late."""

    FEED_SCHEMA = build_raw_schema(c.PLACE, *VERSION_ORDER)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/lines", c.LINE_IDENTITY)

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        lines = get_loadable_lines(feed, keep=(c.PUBLISHED_AT, c.RECEIVED_AT))
        return {"lines": self.table.writer(get_latest_versions(lines))}


class RunningBenchmarks(StreamJob):
    """Maintains peer benchmarks from running sums, without rereading earlier lines."""

    FEED_SCHEMA = build_raw_schema(c.SPECIALTY, c.SUBMITTED, c.ALLOWED, c.PAYMENT)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/benchmarks", c.PEER_KEY)

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "benchmarks": self.table.writer(peers.benchmarks(get_loadable_lines(feed)))
        }


class ProviderRegistry(StreamJob):
    """Adds the earliest record of each new provider to a copy of the ``stored`` provider dimension.

    Stored providers are never updated and have a null ``first_seen_day``. The table is the job's only
    state: each batch reads the rows for its own providers and upserts those that may have changed.
    """

    FEED_SCHEMA = build_raw_schema(*c.PROVIDER_ATTRIBUTES, c.RECEIVED_AT)

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame) -> None:
        super().__init__(spark, folder)
        self.stored = stored
        self.table = KeyedTable(spark, f"{folder}/providers", [c.NPI])

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        if not self.table.exists():
            self.table.upsert(
                _with_first_seen_day(
                    self.stored.withColumn(
                        _FIRST_SEEN, F.lit(None).cast("timestamp_ntz")
                    )
                )
            )
        lines = get_loadable_lines(feed, keep=[c.RECEIVED_AT]).withColumnRenamed(
            c.RECEIVED_AT, _FIRST_SEEN
        )
        return {
            "providers": lines.writeStream.foreachBatch(
                with_scratch_cleanup(self._register)
            )
        }

    def registered(self) -> DataFrame:
        """Return the providers added by the stream."""
        return self.table.read().where(F.isnotnull(_FIRST_SEEN)).drop(_FIRST_SEEN)

    def _register(self, lines: DataFrame, batch_id: int) -> None:
        def get_earliest_records(df: DataFrame) -> DataFrame:
            earliest_line = min_struct(_FIRST_SEEN, *c.PROVIDER_ATTRIBUTES).alias(
                "line"
            )
            earliest_df = df.groupBy(c.NPI).agg(
                earliest_line, F.bool_or("is_stored").alias("is_stored")
            )
            attributes = (
                f"line.{name}" for name in (*c.PROVIDER_ATTRIBUTES, _FIRST_SEEN)
            )
            return earliest_df.select(c.NPI, *attributes, "is_stored")

        incoming_df = materialize(
            get_earliest_records(lines.withColumn("is_stored", F.lit(False))), "batch"
        )
        existing_df = self.table.read(only=incoming_df.select(c.NPI)).withColumn(
            "is_stored", F.isnull(_FIRST_SEEN)
        )
        updates_df = (
            get_earliest_records(union_all([incoming_df, existing_df]))
            .where(~F.col("is_stored"))
            .drop("is_stored")
        )
        self.table.upsert(_with_first_seen_day(updates_df))


def _with_first_seen_day(providers: DataFrame) -> DataFrame:
    return providers.withColumn("first_seen_day", F.to_date(_FIRST_SEEN))
