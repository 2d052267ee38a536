"""Load a table of downloaded files. Invalid files are reported without blocking the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.errors import UnusableSource
from chargelens.operators.joins import lookup_join_aggregate
from chargelens.operators.standardize import is_loadable, standardize
from chargelens.schema import FACTS
from chargelens.scope import ALL_STATES, DEFAULT_SCOPE, Scope
from chargelens.sources.catalog import EXTRACT_TITLE, find_download
from chargelens.sources.downloads import LOADED, parse_file_records
from chargelens.storage.scratch import materialize, materialize_with_metrics
from chargelens.warehouse.load import load_lines
from chargelens.warehouse.store import Warehouse


def load_downloads(
    downloads: DataFrame,
    warehouse: Warehouse,
    scope: Scope | str = ALL_STATES,
    *,
    allow_empty: bool = True
) -> DataFrame:
    """Load all usable files as one release and return each file's status, record count and fact count.

    If no file is usable and the warehouse has a fact table, raise `UnusableSource` and leave it unchanged.
    """
    scope = Scope.of(scope)
    base = warehouse.snapshot_to_load(scope)
    is_usable = F.col("status") == LOADED
    records, metrics = materialize_with_metrics(
        standardize(
            parse_file_records(downloads),
            keep=("file_id", "member_name", "status", "is_record"),
        ),
        usable=F.count_if(is_usable),
    )
    if FACTS in base and not metrics["usable"]:
        raise UnusableSource("None of the downloads can be loaded.")
    should_load = is_usable & is_loadable(scope)
    load_lines(records.where(should_load), warehouse, scope, allow_empty=allow_empty)
    return records.groupBy("file_id", "member_name", "status").agg(
        F.count_if("is_record").alias("records"), F.count_if(should_load).alias("facts")
    )


def load_from_catalogs(
    catalogs: DataFrame,
    downloads: DataFrame,
    warehouse: Warehouse,
    scope: Scope | str = DEFAULT_SCOPE,
    title: str = EXTRACT_TITLE,
) -> DataFrame:
    """Load the latest download of the extract referenced by each catalog, deduplicated by file ID.

    Returns the selected URL, file ID, load status and fact count for each catalog.
    """
    latest_downloads = downloads.groupBy("download_url").agg(
        F.max("file_id").alias("file_id")
    )
    catalog_files = materialize(
        lookup_join_aggregate(
            find_download(catalogs, title), latest_downloads, ["download_url"], "left"
        )
    )
    selected_downloads = lookup_join_aggregate(
        downloads.select("file_id", "file_bytes"),
        catalog_files.select("file_id").distinct(),
        ["file_id"],
        "left_semi",
    )
    load_results = load_downloads(selected_downloads, warehouse, scope).select(
        "file_id", "status", "facts"
    )
    status = (
        F.when(~F.col("is_whole"), "bad_json")
        .when(F.isnull("download_url"), "no_url")
        .when(F.isnull("file_id"), "not_fetched")
        .otherwise(F.col("status"))
    )
    return lookup_join_aggregate(
        catalog_files, load_results, ["file_id"], "left"
    ).select(
        "catalog_id",
        "download_url",
        "file_id",
        status.alias("status"),
        F.coalesce("facts", F.lit(0)).alias("facts"),
    )
