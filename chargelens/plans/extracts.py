"""Jobs that read, clean and profile the publisher's extracts."""

from pyspark.sql import DataFrame, SparkSession

from chargelens import columns as c
from chargelens.operators import standardize
from chargelens.plans.inputs import DataFolder
from chargelens.quality import profiling
from chargelens.schema import resolve_header_positions
from chargelens.scope import DEFAULT_SCOPE, Scope
from chargelens.sources import catalog, downloads
from chargelens.storage.scratch import keep


def catalog_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a download for each dataset in each catalog, preferring ZIP over CSV."""
    return catalog.select_distributions(DataFolder(spark, data_dir).catalogs)


def header_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each download's headers to the standard fields, to detect schema drift early."""
    return downloads.resolve_headers(DataFolder(spark, data_dir).downloads)


def source_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all records in the downloaded CSV files and archives into typed service lines."""
    records = downloads.parse_file_records(DataFolder(spark, data_dir).downloads)
    return standardize.standardize(records.where("is_record"), keep=["file_id"])


def standardize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the raw extract to the fifteen standard columns without filtering any rows."""
    return standardize.standardize(DataFolder(spark, data_dir).raw_lines)


def standardize_legacy_lines(
    spark: SparkSession, data_dir: str, scope: Scope | str = DEFAULT_SCOPE
) -> DataFrame:
    """Return the loadable lines of the legacy extract, which has short headers and no beneficiary count."""
    return standardize.get_loadable_lines(
        DataFolder(spark, data_dir).legacy_lines, scope
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Quarantine rows with a missing key or malformed number and return their keys, measures and reasons."""
    raw = DataFolder(spark, data_dir).raw_lines
    quarantined_df = keep(standardize.rejected_lines(raw), destination, "quarantine")
    positions = resolve_header_positions(raw.columns)
    checked_cols = [
        raw.columns[positions[name]]
        for name in c.REQUIRED + c.MEASURES
        if name in positions
    ]
    return quarantined_df.select(*checked_cols, "reasons")


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw extract's string columns for nulls, blanks, padding, cardinality and most frequent value."""
    return profiling.profile_text_columns(DataFolder(spark, data_dir).raw_lines)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers, codes and ZIPs with conflicting attribute values, of which a load keeps only one."""
    lines = standardize.get_loadable_lines(DataFolder(spark, data_dir).raw_lines)
    return profiling.find_dimension_conflicts(lines)
