"""Export of a denormalized table for analysts, partitioned by state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.errors import WarehouseNotFound
from chargelens.operators.star import flatten
from chargelens.schema import BENCHMARKS, FACTS, GEOGRAPHY, PROCEDURES, PROVIDERS
from chargelens.scope import STATE_CODE_PATTERN
from chargelens.storage.files import read_parquet
from chargelens.storage.versions import VersionedFolder
from chargelens.warehouse.snapshot import Snapshot

_PARTITION_COLUMN = "state"


def export_warehouse(snapshot: Snapshot, folder: str) -> str:
    """Publish the denormalized facts as the latest export version and return their Parquet path.

    Rows without a two-letter state go to the 'UNKNOWN' partition. The original state column stays in
    the files, because partition paths cannot distinguish null from an empty string. There is no
    shuffle by state, so the largest state is written with the same parallelism as it is read.
    """
    versions = VersionedFolder(snapshot.spark, folder)
    version = versions.latest_version() + 1
    denormalized_df = flatten(
        *(
            snapshot[name]
            for name in (FACTS, PROVIDERS, PROCEDURES, GEOGRAPHY, BENCHMARKS)
        )
    )
    state = F.col(c.STATE)
    export_df = denormalized_df.withColumn(
        _PARTITION_COLUMN,
        F.when(state.rlike(rf"\A{STATE_CODE_PATTERN}\z"), state).otherwise(c.UNKNOWN),
    )
    path = versions.new_data_path("export")
    export_df.write.parquet(path, partitionBy=_PARTITION_COLUMN)
    versions.publish(
        version, {"path": versions.relative(path), "columns": export_df.schema.toDDL()}
    )
    return path


def read_export(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Read the latest export, optionally pruned to one ``state`` partition."""
    versions = VersionedFolder(spark, folder)
    version = versions.latest_version()
    if not version:
        raise WarehouseNotFound(f"Nothing has been exported to {folder}.")
    manifest = versions.manifest(version)
    df = read_parquet(
        spark, versions.absolute(manifest["path"]), schema=manifest["columns"]
    )
    return (df if state is None else df.where(F.col(_PARTITION_COLUMN) == state)).drop(
        _PARTITION_COLUMN
    )
