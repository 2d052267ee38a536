"""Jobs that backfill each streaming job from a full table and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.plans.inputs import DataFolder
from chargelens.sources.tables import DOWNLOADS, RAW_LINES
from chargelens.storage.scratch import new_scratch_path
from chargelens.streaming.ingest import DownloadIngest, LineIngest, ResendFilter
from chargelens.streaming.monitors import DailyIntake, MarkupAlerts, UpcodingMonitor
from chargelens.streaming.tables import LatestLines, ProviderRegistry, RunningBenchmarks


def stream_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and ingest incoming lines exactly once, quarantining lines with missing keys."""
    job = LineIngest(spark, new_scratch_path(spark, "line-ingest"))
    job.replay(DataFolder(spark, data_dir).path(RAW_LINES))
    return job.daily_outcomes()


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append lines from newly downloaded files, skipping content that was already loaded."""
    job = DownloadIngest(spark, new_scratch_path(spark, "download-ingest"))
    job.replay(DataFolder(spark, data_dir).path(DOWNLOADS))
    return job.state_totals()


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered lines while preserving corrections."""
    job = ResendFilter(spark, new_scratch_path(spark, "resend-filter"))
    job.replay(DataFolder(spark, data_dir).path(RAW_LINES))
    raw_columns = (
        "rndrng_npi",
        c.CODE,
        "rndrng_prvdr_zip5",
        c.PLACE,
        c.SERVICES,
        "avg_sbmtd_chrg",
    )
    return job.deliveries().select(
        *raw_columns, F.to_date(c.PUBLISHED_AT).alias("published_day")
    )


def stream_provider_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new providers with their first-seen attributes, leaving existing providers unchanged."""
    existing_providers = DataFolder(spark, data_dir).providers
    job = ProviderRegistry(
        spark, new_scratch_path(spark, "provider-registry"), existing_providers
    )
    job.replay(DataFolder(spark, data_dir).path(RAW_LINES))
    return job.registered()


def stream_latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each line, handling late and out-of-order corrections."""
    job = LatestLines(spark, new_scratch_path(spark, "latest-lines"))
    job.replay(DataFolder(spark, data_dir).path(RAW_LINES))
    measures = (c.SERVICES, c.SUBMITTED, c.ALLOWED, c.PAYMENT)
    return job.table.read().select(*c.LINE_IDENTITY, *measures, "rows_seen")


def stream_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update peer benchmarks incrementally, without rereading earlier lines."""
    job = RunningBenchmarks(spark, new_scratch_path(spark, "running-benchmarks"))
    job.replay(DataFolder(spark, data_dir).path(RAW_LINES))
    return job.table.read()


def stream_markup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming lines against the stored benchmarks and emit markup alerts immediately."""
    data = DataFolder(spark, data_dir)
    job = MarkupAlerts(
        spark, new_scratch_path(spark, "markup-alerts"), data.providers, data.benchmarks
    )
    job.replay(DataFolder(spark, data_dir).path(RAW_LINES))
    return job.alerts()


def stream_upcoding_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each provider was first flagged for upcoding and whether it is still flagged."""
    job = UpcodingMonitor(spark, new_scratch_path(spark, "upcoding-monitor"))
    job.replay(DataFolder(spark, data_dir).path(RAW_LINES))
    return job.watch_list()


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of total, late and missing-key lines by publication date and state."""
    job = DailyIntake(spark, new_scratch_path(spark, "daily-intake"))
    job.replay(DataFolder(spark, data_dir).path(RAW_LINES))
    return job.table.read()
