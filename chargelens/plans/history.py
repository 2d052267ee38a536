"""Jobs that compare three releases: the legacy extract, the warehouse and the latest extract."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.analysis import releases
from chargelens.operators.standardize import get_loadable_lines
from chargelens.operators.star import with_providers
from chargelens.plans.inputs import DataFolder
from chargelens.storage.scratch import keep


def provider_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 provider history, capturing changes that an insert-only dimension loses."""
    data = DataFolder(spark, data_dir)
    ordered_releases = [
        get_loadable_lines(data.legacy_lines),
        data.providers,
        get_loadable_lines(data.raw_lines),
    ]
    return keep(
        releases.provider_history(ordered_releases), destination, "provider_history"
    )


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report additions, removals and changes by provider and code from the warehouse to the latest extract."""
    data = DataFolder(spark, data_dir)
    return releases.compare_releases(
        before=data.facts, after=get_loadable_lines(data.raw_lines)
    )


def repeat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers flagged for markup on the same procedure in at least two releases."""
    data = DataFolder(spark, data_dir)
    return releases.find_repeat_outliers(
        {
            "legacy": get_loadable_lines(data.legacy_lines),
            "stored": with_providers(data.facts, data.providers),
            "latest": get_loadable_lines(data.raw_lines),
        }
    )
