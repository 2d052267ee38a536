"""The command line: ``python -m chargelens <command>``."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.audit import run_audit
from chargelens.errors import ChargeLensError, summarize_error
from chargelens.plans.index import discover_jobs
from chargelens.reports.drafts import CallLimits
from chargelens.reports.hosted_model import HostedModel
from chargelens.reports.memos import FORMATS, write_warehouse_memos
from chargelens.reports.narratives import with_model_narrative, with_template_narrative
from chargelens.schema import BENCHMARKS, PROVIDERS, TABLE_SCHEMAS
from chargelens.scope import ALL_STATES, DEFAULT_SCOPE, Scope
from chargelens.session import local_session_builder, session_builder
from chargelens.sources.catalog import EXTRACT_TITLE
from chargelens.sources.extracts import read_extracts
from chargelens.sources.fetch import fetch_extract
from chargelens.sources.tables import DOWNLOAD_SCHEMA
from chargelens.storage.scratch import materialize
from chargelens.streaming import ingest, monitors, tables
from chargelens.warehouse import writes
from chargelens.warehouse.diagnostics import diagnose
from chargelens.warehouse.export import export_warehouse
from chargelens.warehouse.load import summarize_snapshot, load_release, merge_release
from chargelens.warehouse.load_downloads import load_downloads
from chargelens.warehouse.load_states import load_each_state
from chargelens.warehouse.maintenance import reconcile
from chargelens.warehouse.store import DEFAULT_ROOT, Warehouse, find_warehouse
from chargelens.warehouse.views import summarize_registered_objects, run_sql

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50

# The streaming jobs, each with the warehouse tables that it is given.
_STREAMS = {
    "lines": (ingest.LineIngest, ()),
    "downloads": (ingest.DownloadIngest, ()),
    "resends": (ingest.ResendFilter, ()),
    "latest": (tables.LatestLines, ()),
    "benchmarks": (tables.RunningBenchmarks, ()),
    "providers": (tables.ProviderRegistry, (PROVIDERS,)),
    "alerts": (monitors.MarkupAlerts, (PROVIDERS, BENCHMARKS)),
    "upcoding": (monitors.UpcodingMonitor, ()),
    "intake": (monitors.DailyIntake, ()),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its status.

    That is 1 if a health check could not run, and 2 if a request, path, statement or value is refused.
    """
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chargelens").setLevel(logging.INFO)
    try:
        return options.command(_get_or_create_session(), options) or 0
    except (ChargeLensError, AnalysisException, SparkRuntimeException) as error:
        log.error("%s", summarize_error(error))
        return 2


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load an extract into the warehouse of a scope."""
    warehouse = _get_target_warehouse(spark, options)
    checks = {"strict": options.strict, "allow_empty": options.allow_empty}
    summarize_snapshot(
        load_release(
            _resolve_source(spark, options), warehouse, options.states, **checks
        )
    ).show()


def _load_states(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load each state into a warehouse of its own, refusing those with a malformed number."""
    source = _resolve_source(spark, options)
    raw = (
        source
        if isinstance(source, DataFrame)
        else materialize(read_extracts(spark, source))
    )
    load_each_state(raw, options.root).orderBy("state").show(26 * 26)


def _load_downloads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a table of downloaded files as one release, reporting the bad ones instead of failing."""
    downloads = spark.read.schema(DOWNLOAD_SCHEMA).parquet(options.table)
    warehouse = _get_target_warehouse(spark, options)
    _write_or_show(
        load_downloads(
            downloads, warehouse, options.states, allow_empty=options.allow_empty
        ),
        options,
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply new and corrected lines to a warehouse, keeping the facts that they don't mention."""
    summarize_snapshot(
        merge_release(
            spark.read.parquet(options.table), _find_existing_warehouse(spark, options)
        )
    ).show()


def _write(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append to, replace or delete from one table, unless that would break the warehouse's keys or types."""
    warehouse = _find_existing_warehouse(spark, options)
    if options.delete_where:
        snapshot = writes.delete_rows(
            warehouse, options.table, F.expr(options.delete_where)
        )
    else:
        write = writes.append_rows if options.append else writes.replace_rows
        snapshot = write(
            warehouse,
            options.table,
            spark.read.parquet(options.append or options.replace),
        )
    snapshot.row_counts().show(truncate=False)


def _audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load, reconcile and check a warehouse, and write memos, in one go."""
    audit = run_audit(
        _resolve_source(spark, options),
        _get_target_warehouse(spark, options),
        options.reports,
        options.states,
        strict=options.strict,
        allow_empty=options.allow_empty,
        **_memo_options(options),
    )
    return _show_health(audit.health)


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create missing tables, rebuild the benchmarks by the providers' specialties and store the views."""
    summarize_registered_objects(
        reconcile(_find_existing_warehouse(spark, options))
    ).show(truncate=False)


def _diagnose(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check a warehouse's health without changing it."""
    definitions = (
        spark.read.parquet(options.definitions) if options.definitions else None
    )
    return _show_health(
        diagnose(
            spark,
            options.warehouse,
            options.states,
            root=options.root,
            definitions=definitions,
        )
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a memo for each of a warehouse's highest markup anomalies."""
    where = {"folder": options.warehouse, "scope": options.states, "root": options.root}
    memos = write_warehouse_memos(
        spark, options.reports, **where, **_memo_options(options)
    )
    memos.orderBy("memo_rank").select("file_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a warehouse as one wide table, divided by state."""
    log.info(
        "Exported to %s",
        export_warehouse(
            _find_existing_warehouse(spark, options).snapshot(), options.to
        ),
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over a warehouse's five tables and three scoring views."""
    _write_or_show(
        run_sql(_find_existing_warehouse(spark, options).snapshot(), options.statement),
        options,
    )


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made jobs over a warehouse or a folder of Parquet tables."""
    job = discover_jobs()[options.name]
    arguments = _model_options(options)
    if options.destination:
        arguments["destination"] = options.destination
    if unknown := arguments.keys() - inspect.signature(job).parameters.keys():
        raise ChargeLensError(
            f"The job {options.name} takes no {', '.join(sorted(unknown))}."
        )
    _write_or_show(
        job(
            spark,
            options.data or _find_existing_warehouse(spark, options).folder,
            **arguments,
        ),
        options,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming job over the Parquet files that land in a folder."""
    job_type, needed = _STREAMS[options.name]
    snapshot = _find_existing_warehouse(spark, options).snapshot() if needed else None
    job = job_type(spark, options.folder, *(snapshot[name] for name in needed))
    feed = job.read_feed(options.feed, maxFilesPerTrigger=options.files_per_batch)
    if options.every:
        job.start(feed, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(feed)


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the data folders that a warehouse's newest versions no longer need."""
    for path in _find_existing_warehouse(spark, options).unused_paths(
        options.keep_versions
    ):
        print(path)


def _get_or_create_session() -> SparkSession:
    """The session that is already running, or that spark-submit describes, or else a local one."""
    is_submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    builder = (
        session_builder()
        if is_submitted
        else local_session_builder().config("spark.log.level", "OFF")
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _resolve_source(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | str | list[str]:
    if options.catalog:
        return fetch_extract(
            spark,
            options.catalog,
            options.downloads,
            options.title,
            force=options.force_download,
        )
    return options.files or spark.read.parquet(options.table)


def _get_target_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    if options.warehouse:
        return Warehouse(spark, options.warehouse)
    return Warehouse.for_scope(spark, options.root, options.states)


def _find_existing_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    return find_warehouse(spark, options.warehouse, options.states, options.root)


def _model_options(options: argparse.Namespace) -> dict:
    """The hosted model and how to call it; nothing unless it was asked for."""
    if not options.use_model:
        return {}
    limits = CallLimits(options.calls_per_second, options.concurrent_calls)
    return {
        "model": HostedModel.from_environment(),
        "limits": limits,
        "drafts_folder": options.drafts,
    }


def _memo_options(options: argparse.Namespace) -> dict:
    by_model = partial(with_model_narrative, **_model_options(options))
    return {
        "limit": options.limit,
        "run_time": options.run_time,
        "file_format": options.format,
        "narrate": by_model if options.use_model else with_template_narrative,
    }


def _show_health(findings: DataFrame) -> int:
    findings.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0 if findings.where(F.col("status") == "ERROR").isEmpty() else 1


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _scope(text: str) -> Scope:
    try:
        return ALL_STATES if text.lower() == "all" else Scope.of(text)
    except ChargeLensError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "chargelens", description="Find billing outliers with Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *option_groups) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        name = command.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add(_load, _source_arguments, _target_arguments, _strict_argument)
    add(_load_states, _source_arguments).add_argument(
        "--root", default=DEFAULT_ROOT, metavar="FOLDER"
    )
    add(_load_downloads, _target_arguments, _output_argument).add_argument(
        "--table",
        required=True,
        metavar="PATH",
        help="Parquet table of file_id and file_bytes",
    )
    add(_merge, _warehouse_arguments).add_argument(
        "--table",
        required=True,
        metavar="PATH",
        help="Parquet table of raw lines with their timestamps",
    )
    add(_write, _write_arguments, _warehouse_arguments)
    add(_reconcile, _warehouse_arguments)
    add(_diagnose, _warehouse_arguments).add_argument(
        "--definitions",
        metavar="PATH",
        help="Parquet table of SQL to scan for legacy names",
    )
    add(_report, _warehouse_arguments, _memo_arguments)
    add(_audit, _source_arguments, _target_arguments, _strict_argument, _memo_arguments)
    add(_export, _warehouse_arguments).add_argument(
        "--to", required=True, metavar="FOLDER"
    )
    add(_sql, _warehouse_arguments, _output_argument).add_argument("statement")
    add(_job, _job_arguments, _output_argument)
    add(_stream, _stream_arguments, _warehouse_arguments)
    add(_unused, _warehouse_arguments).add_argument(
        "--keep-versions", type=int, default=2
    )
    return parser


def _source_arguments(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--files", nargs="+", metavar="PATH", help="CSV files or ZIP archives"
    )
    source.add_argument("--table", metavar="PATH", help="an all-text Parquet table")
    source.add_argument(
        "--catalog", metavar="URL", help="JSON catalog in which to find the extract"
    )
    parser.add_argument(
        "--title", default=EXTRACT_TITLE, help="the extract's title in the catalog"
    )
    parser.add_argument("--downloads", default="downloads", metavar="FOLDER")
    parser.add_argument(
        "--force-download", action="store_true", help="ignore an earlier download"
    )


def _target_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--states", type=_scope, default=DEFAULT_SCOPE, help="'FL, GA' or 'all'"
    )
    parser.add_argument(
        "--warehouse", metavar="FOLDER", help="default: the scope's under --root"
    )
    parser.add_argument("--root", default=DEFAULT_ROOT, metavar="FOLDER")
    parser.add_argument(
        "--allow-empty", action="store_true", help="load a release that leaves no facts"
    )


def _write_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", choices=list(TABLE_SCHEMAS))
    change = parser.add_mutually_exclusive_group(required=True)
    change.add_argument("--append", metavar="PATH", help="Parquet table of rows to add")
    change.add_argument(
        "--replace", metavar="PATH", help="Parquet table to put in its place"
    )
    change.add_argument("--delete-where", metavar="CONDITION", help="in Spark SQL")


def _strict_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed number"
    )


def _warehouse_arguments(
    parser: argparse.ArgumentParser, *, or_data: bool = False
) -> None:
    which = parser.add_mutually_exclusive_group()
    which.add_argument(
        "--warehouse", metavar="FOLDER", help="default: the newest under --root"
    )
    which.add_argument(
        "--states", type=_scope, help="take this scope's warehouse under --root"
    )
    if or_data:
        which.add_argument(
            "--data", metavar="FOLDER", help="take a folder of input tables instead"
        )
    parser.add_argument("--root", default=DEFAULT_ROOT, metavar="FOLDER")


def _job_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(discover_jobs()), metavar="name", help="%(choices)s"
    )
    _warehouse_arguments(parser, or_data=True)
    parser.add_argument(
        "--destination", metavar="FOLDER", help="keep what the job writes there"
    )
    _add_model_arguments(parser)


def _memo_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--reports", default="reports", metavar="FOLDER")
    parser.add_argument("--limit", type=int, default=10, help="number of memos")
    parser.add_argument("--format", choices=FORMATS, default="pdf")
    parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="ISO time; default: now"
    )
    _add_model_arguments(parser)


def _add_model_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--use-model", action="store_true", help="let a hosted model draft narratives"
    )
    parser.add_argument("--calls-per-second", type=float, default=CallLimits.per_second)
    parser.add_argument(
        "--concurrent-calls", type=int, help="default: one for each core"
    )
    parser.add_argument(
        "--drafts",
        metavar="FOLDER",
        help="save drafts there, and reuse those that it has",
    )


def _stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=list(_STREAMS))
    parser.add_argument(
        "--feed", required=True, metavar="FOLDER", help="where files land"
    )
    parser.add_argument(
        "--folder", required=True, help="for the job's tables and progress"
    )
    parser.add_argument("--files-per-batch", type=int, default=1000)
    parser.add_argument(
        "--every", help="such as '1 minute'; default: catch up and stop"
    )


def _output_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", help="write the result to this new folder"
    )
