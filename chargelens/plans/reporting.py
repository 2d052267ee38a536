"""Jobs that generate audit reports from markup anomalies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.audit import run_audit
from chargelens.functions import formatting
from chargelens.plans.inputs import (
    DataFolder,
    load_markup_anomalies,
    resolve_output_folder,
    working_copy,
)
from chargelens.reports import context, layout, narratives, worklist
from chargelens.reports.drafts import CallLimits, NarrativeModel
from chargelens.reports.memos import write_warehouse_memos
from chargelens.storage.scratch import keep, new_scratch_path
from chargelens.warehouse.maintenance import refresh_benchmarks
from chargelens.warehouse.store import Warehouse

# Memo names include the run timestamp. Fixed defaults keep them deterministic across reruns.
MEMO_TIME = datetime(2026, 3, 4, 15, 5)
WORKLIST_TIME = datetime(2026, 3, 4, 0, 5)

_MEMO_FIGURES = (c.CODE, c.SHOWN_MARKUP, c.SHOWN_BASELINE, c.GROUP_SIZE)
_NARRATED = (
    c.FACT_ID,
    c.NPI,
    "narrative",
    *narratives.PROVENANCE_COLUMNS,
    "narrative_note",
)


def audit_end_to_end(
    spark: SparkSession, data_dir: str, run_time: datetime = MEMO_TIME
) -> DataFrame:
    """Load, reconcile and validate the default scope, then write memos for its top ten anomalies."""
    audit = run_audit(
        DataFolder(spark, data_dir).raw_lines,
        Warehouse.in_scratch(spark),
        new_scratch_path(spark, "reports"),
        run_time=run_time,
    )
    return audit.memos.select(
        "memo_rank", "memo_name", c.NPI, c.SPECIALTY, *_MEMO_FIGURES
    )


def memo_batch(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    run_time: datetime = MEMO_TIME,
    destination: str | None = None,
) -> DataFrame:
    """Write a named text memo for each of the top markup anomalies."""
    memos = _write_memos(spark, data_dir, destination, limit=limit, run_time=run_time)
    return memos.select(
        "memo_rank", "memo_name", c.FACT_ID, c.NPI, *_MEMO_FIGURES, "memo_text"
    )


def memo_pdf_export(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    run_time: datetime = MEMO_TIME,
    destination: str | None = None,
) -> DataFrame:
    """Write a one-page PDF memo for each of the top markup anomalies, and list the files."""
    memos = _write_memos(
        spark, data_dir, destination, limit=limit, run_time=run_time, file_format="pdf"
    )
    return memos.select(
        "memo_rank", "memo_name", c.FACT_ID, c.NPI, "file_name", "file_bytes"
    )


def anomaly_worklist(
    spark: SparkSession, data_dir: str, run_time: datetime = WORKLIST_TIME
) -> DataFrame:
    """Build a ranked worklist of all markup anomalies, each with a memo name and a summary."""
    return worklist.build_worklist(
        load_markup_anomalies(DataFolder(spark, data_dir)), None, run_time
    )


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line summary of each markup anomaly without writing memos."""
    return anomaly_worklist(spark, data_dir).select(c.FACT_ID, "summary")


def memo_names(
    spark: SparkSession, data_dir: str, run_time: datetime = MEMO_TIME
) -> DataFrame:
    """Return the memo name that a batch run would assign to each anomaly."""
    return anomaly_worklist(spark, data_dir, run_time).select(c.FACT_ID, "memo_name")


def audit_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anomaly as a nested record of provider, procedure, billing metrics and risk."""
    return context.build_audit_context(
        load_markup_anomalies(DataFolder(spark, data_dir))
    )


def memo_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted identity, metric and risk fields of each anomaly's memo, for any renderer."""
    return layout.memo_fields(load_markup_anomalies(DataFolder(spark, data_dir)))


def audit_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a templated narrative for each anomaly, with provenance showing that no model was used."""
    with_narratives = narratives.with_template_narrative(
        load_markup_anomalies(DataFolder(spark, data_dir))
    )
    return with_narratives.select(
        c.FACT_ID,
        formatting.format_ratio(F.col(c.SHOWN_MARKUP)).alias("markup_text"),
        formatting.format_ratio(F.col(c.SHOWN_BASELINE)).alias("baseline_text"),
        "narrative",
        *narratives.PROVENANCE_COLUMNS,
    )


def model_narratives(
    spark: SparkSession,
    data_dir: str,
    model: NarrativeModel | None = None,
    limits: CallLimits = CallLimits(),
    drafts_folder: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Generate a narrative for each anomaly with ``model``. No requests are sent unless a model is given.

    Falls back to the template when there is no draft. The result is written to storage so that
    downstream actions do not call the model again.
    """
    anomalies = load_markup_anomalies(DataFolder(spark, data_dir))
    with_narratives = narratives.with_model_narrative(
        anomalies, model, limits, drafts_folder
    )
    return keep(with_narratives.select(*_NARRATED), destination, "narratives")


def recorded_narratives(
    spark: SparkSession, data_dir: str, model_name: str = "drafter-2"
) -> DataFrame:
    """Build each anomaly's narrative from recorded model responses, falling back to the template."""
    data = DataFolder(spark, data_dir)
    with_narratives = narratives.with_recorded_narrative(
        load_markup_anomalies(data), data.replies, model_name
    )
    return with_narratives.select(*_NARRATED)


def latin1_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize provider names and procedure descriptions for Latin-1 fonts; count unencodable characters."""
    data = DataFolder(spark, data_dir)
    full_name = formatting.format_full_name(c.FIRST_NAME, c.LAST_NAME)
    texts = (
        data.providers.select(F.lit("provider"), c.NPI, full_name)
        .union(data.procedures.select(F.lit("procedure"), c.CODE, c.DESCRIPTION))
        .toDF("source_kind", "source_key", "text")
    )
    return texts.select(
        "source_kind",
        "source_key",
        formatting.to_latin1("text").alias("safe_text"),
        formatting.count_unencodable_chars("text").alias("lost_chars"),
    )


def _write_memos(
    spark: SparkSession, data_dir: str, destination: str | None, **options
) -> DataFrame:
    warehouse = working_copy(DataFolder(spark, data_dir))
    refresh_benchmarks(warehouse)
    return write_warehouse_memos(
        spark,
        resolve_output_folder(spark, destination, "reports"),
        warehouse.folder,
        **options,
    )
