"""Streaming jobs that append incoming lines to tables with exactly-once semantics."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chargelens import columns as c
from chargelens.functions.numbers import total
from chargelens.operators.standardize import (
    get_loadable_lines,
    rejected_lines,
    standardize,
)
from chargelens.schema import STANDARD_FIELDS, build_schema
from chargelens.sources.downloads import parse_file_records
from chargelens.sources.tables import RAW_LINE_SCHEMA
from chargelens.streaming.job import StreamJob

_TIMESTAMP_COLUMNS = (c.PUBLISHED_AT, c.RECEIVED_AT)


class LineIngest(StreamJob):
    """Writes cleaned lines to one table and quarantines lines with missing keys in another."""

    FEED_SCHEMA = RAW_LINE_SCHEMA

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "clean": self._append_to(
                "clean", get_loadable_lines(feed, keep=_TIMESTAMP_COLUMNS)
            ),
            "quarantine": self._append_to(
                "quarantine", rejected_lines(feed, check_numbers=False)
            ),
        }

    def clean(self) -> DataFrame:
        return self._appended(
            "clean", build_schema(*_TIMESTAMP_COLUMNS, *STANDARD_FIELDS)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw rejected rows with their rejection ``reasons``."""
        return self._appended(
            "quarantine", f"{RAW_LINE_SCHEMA.toDDL()}, reasons array<string>"
        )

    def daily_outcomes(self) -> DataFrame:
        """Return line counts and service totals by received day and outcome."""
        accepted_df = self.clean().withColumn("outcome", F.lit("accepted"))
        rejected_df = standardize(self.quarantine(), _TIMESTAMP_COLUMNS).withColumn(
            "outcome", F.lit("rejected")
        )
        return (
            accepted_df.unionByName(rejected_df)
            .groupBy(F.to_date(c.RECEIVED_AT).alias("received_day"), "outcome")
            .agg(F.count("*").alias("lines"), total(c.SERVICES).alias("total_services"))
        )


class DownloadIngest(StreamJob):
    """Deduplicates incoming downloads by content and appends their loadable lines."""

    FEED_SCHEMA = "file_id bigint, file_bytes binary"

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        unique_files = deduplicate_stream(
            feed.select("file_id", "file_bytes"), F.col("file_bytes")
        )
        lines = get_loadable_lines(parse_file_records(unique_files), keep=["file_id"])
        return {"lines": self._append_to("lines", lines)}

    def lines(self) -> DataFrame:
        """Return the ingested lines, each with the ``file_id`` retained by deduplication."""
        return self._appended(
            "lines", f"file_id bigint, {build_schema(*STANDARD_FIELDS).toDDL()}"
        )

    def state_totals(self) -> DataFrame:
        return (
            self.lines()
            .groupBy(F.col(c.STATE).alias("state"))
            .agg(
                F.count_distinct("file_id").alias("files"),
                F.count("*").alias("lines"),
                F.count_distinct(c.NPI).alias("providers"),
                total(c.SERVICES).alias("total_services"),
            )
        )


class ResendFilter(StreamJob):
    """Deduplicates deliveries on all columns except the received timestamp."""

    FEED_SCHEMA = RAW_LINE_SCHEMA

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        # JSON encoding distinguishes nulls from empty strings and preserves column boundaries.
        key_columns = (
            F.col(name).cast("string") for name in feed.columns if name != c.RECEIVED_AT
        )
        deduplicated_df = deduplicate_stream(feed, F.to_json(F.array(*key_columns)))
        return {"deliveries": self._append_to("deliveries", deduplicated_df)}

    def deliveries(self) -> DataFrame:
        return self._appended("deliveries", RAW_LINE_SCHEMA)


def deduplicate_stream(feed: DataFrame, dedup_key: Column) -> DataFrame:
    """Keep one row per distinct ``dedup_key`` across micro-batches and restarts.

    The state store holds a SHA-256 digest of each key instead of the key itself. Spark's
    deduplication has no map-side combine, so each task first deduplicates its own Arrow batches.
    Otherwise every duplicate of a hot key would be shuffled to a single task.
    """
    hashed_df = feed.withColumn("_digest", F.unhex(F.sha2(dedup_key, 256)))
    locally_deduplicated_df = hashed_df.mapInArrow(
        _deduplicate_batches_by_digest, hashed_df.schema
    )
    return locally_deduplicated_df.dropDuplicates(["_digest"]).drop("_digest")


def _deduplicate_batches_by_digest(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = batch["_digest"]
        yield batch.take(pc.index_in(digests.unique(), digests))
