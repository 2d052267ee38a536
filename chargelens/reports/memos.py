"""Write one memo file for each of the top markup anomalies."""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chargelens import columns as c
from chargelens.operators.ranking import POSITION
from chargelens.operators.scoring import get_top_anomalies
from chargelens.reports import layout, worklist
from chargelens.reports.narratives import with_template_narrative
from chargelens.reports.pdf import render_page
from chargelens.scope import Scope
from chargelens.storage import files
from chargelens.storage.files import locate_in_task
from chargelens.storage.scratch import materialize_with_metrics
from chargelens.warehouse.store import DEFAULT_ROOT, find_warehouse
from chargelens.warehouse.views import billing_elasticity_anomalies

log = logging.getLogger(__name__)

FORMATS = ("txt", "pdf")

_MEMOS_PER_TASK = 1000
_PDF_NOTICE = "Confidential. A statistical outlier is not proof of wrongdoing."


def write_warehouse_memos(
    spark: SparkSession,
    reports_folder: str,
    folder: str | None = None,
    scope: Scope | str | None = None,
    *,
    root: str = DEFAULT_ROOT,
    limit: int = 10,
    run_time: datetime | None = None,
    **options,
) -> DataFrame:
    """Run `write_memos` on the warehouse identified by ``folder`` or ``scope``; see `find_warehouse`."""
    snapshot = find_warehouse(spark, folder, scope, root).snapshot()
    anomalies = billing_elasticity_anomalies(snapshot)
    return write_memos(
        anomalies,
        reports_folder,
        snapshot.scope,
        limit=limit,
        run_time=run_time,
        **options,
    )


def write_memos(
    anomalies: DataFrame,
    reports_folder: str,
    scope: Scope | None,
    *,
    limit: int = 10,
    run_time: datetime | None = None,
    file_format: str = "txt",
    narrate: Callable[[DataFrame], DataFrame] = with_template_narrative,
) -> DataFrame:
    """Write and log a Latin-1 text or PDF memo for each of the top ``limit`` anomalies.

    Files are rendered and written on the executors. Returns one row per memo with its rank, name
    and text, the anomaly's key metrics, and the file name and size.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"Memos are written as {' or '.join(FORMATS)}, not as {file_format!r}."
        )
    spark = anomalies.sparkSession
    run_time = run_time or datetime.now()
    reports_folder = files.qualify_path(spark, str(reports_folder))
    files.make_folder(spark, reports_folder)

    top_anomalies = get_top_anomalies(anomalies, limit)
    if limit > _MEMOS_PER_TASK:
        top_anomalies = top_anomalies.repartition(POSITION)
    memos = _build_memo_rows(narrate(top_anomalies), scope, run_time).withColumn(
        "file_name", F.concat("memo_name", F.lit(f".{file_format}"))
    )
    render = _make_pdf_renderer(run_time) if file_format == "pdf" else _encode_memo_text
    write_results = memos.mapInArrow(
        partial(_write_memo_files, folder=reports_folder, render=render),
        StructType([*memos.schema, StructField("file_bytes", LongType())]),
    )
    written_memos, metrics = materialize_with_metrics(
        write_results.drop("sections"), memos=F.count("*")
    )

    if log.isEnabledFor(logging.INFO):
        for memo in (
            written_memos.orderBy("memo_rank").select("summary").toLocalIterator()
        ):
            log.info("%s", memo.summary)
    if not metrics["memos"]:
        log.warning(
            "No memos were written, as there are no anomalies. Are there benchmarks?"
        )
    return written_memos


def _build_memo_rows(
    anomalies: DataFrame, scope: Scope | None, run_time: datetime
) -> DataFrame:
    return anomalies.select(
        F.col(POSITION).alias("memo_rank"),
        worklist.memo_name(scope, run_time).alias("memo_name"),
        c.FACT_ID,
        c.NPI,
        c.SPECIALTY,
        c.CODE,
        c.SHOWN_MARKUP,
        c.SHOWN_BASELINE,
        c.GROUP_SIZE,
        worklist.summary().alias("summary"),
        layout.memo_sections().alias("sections"),
    ).withColumn(
        "memo_text", layout.memo_text(F.col("memo_name"), F.col("sections"), run_time)
    )


def _encode_memo_text(memo: dict) -> bytes:
    return memo["memo_text"].encode("latin-1")


def _make_pdf_renderer(run_time: datetime) -> Callable[[dict], bytes]:
    title = layout.TITLE
    date_line = layout.format_date_line(run_time)
    footer = f"{_PDF_NOTICE}    Written {run_time:%Y-%m-%d %H:%M}    Page 1 of 1"

    def render_pdf(memo: dict) -> bytes:
        return render_page(
            title, f"{memo['memo_name']}    {date_line}", memo["sections"], footer
        )

    return render_pdf


def _write_memo_files(
    batches: Iterable[pa.RecordBatch], folder: str, render: Callable[[dict], bytes]
) -> Iterator[pa.RecordBatch]:
    """Write each memo to a hidden temp file and rename it, so a failed task leaves no partial memo."""
    filesystem, folder_path = locate_in_task(folder)
    for batch in batches:
        file_sizes = []
        for memo in batch.to_pylist():
            temp_path = f"{folder_path}/.draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as stream:
                file_sizes.append(stream.write(render(memo)))
            filesystem.move(temp_path, f"{folder_path}/{memo['file_name']}")
        yield batch.append_column("file_bytes", pa.array(file_sizes, pa.int64()))
