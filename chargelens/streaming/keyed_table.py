"""A merge-on-read Parquet table that supports streaming upserts without a full rewrite per batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chargelens.errors import WarehouseNotFound
from chargelens.frames import union_all
from chargelens.operators.joins import lookup_join
from chargelens.storage.files import read_parquet
from chargelens.storage.scratch import estimate_source_bytes
from chargelens.storage.versions import VersionedFolder


class KeyedTable:
    """A table where each upsert adds a layer of full rows and reads return the latest row per key.

    Replaying the last upsert after a stream restart is therefore idempotent. Null keys compare equal.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        max_layers: int = 12,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.max_layers = max_layers
        self._versions = VersionedFolder(spark, folder)

    def exists(self) -> bool:
        return self._versions.latest_version() > 0

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return one row per key, as of the last committed upsert.

        ``only`` is a materialized table of distinct values for a subset of the key columns. Layers are
        filtered to those values before merging, which avoids shuffling the rest of the table.
        """
        version = self._versions.latest_version()
        if not version:
            raise WarehouseNotFound(
                f"No batch has been written to {self._versions.folder}."
            )
        manifest = self._versions.manifest(version)
        return self._merged(manifest["layers"], manifest["columns"], only)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return them read back from storage."""
        version = self._versions.latest_version()
        layers = self._versions.manifest(version)["layers"] if version else []
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)
        new_layer = self._write_layer(rows, schema)
        layers = self._compacted([*layers, new_layer], schema)
        self._versions.publish(version + 1, {"columns": schema, "layers": layers})
        return self._scan(new_layer["path"], schema)

    def writer(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the changed rows of a streaming aggregation on each batch."""
        update_writer = aggregated_df.writeStream.outputMode("update")
        return update_writer.foreachBatch(lambda rows, batch_id: self.upsert(rows))

    def unused_paths(self, keep_versions: int = 2) -> list[str]:
        """See `VersionedFolder.unused_paths`."""
        return self._versions.unused_paths(keep_versions)

    def _compacted(self, layers: list[dict], schema: str) -> list[dict]:
        """Compact the layers if there are more than ``max_layers``.

        Merges from the oldest layer that is no larger than all newer layers combined, or merges the
        last two if none qualifies. This defers rewriting a large layer until at least as much data
        has been written after it.
        """
        if len(layers) <= self.max_layers:
            return layers
        sizes = [layer["bytes"] for layer in layers]
        candidate_starts = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        start = next(candidate_starts, len(layers) - 2)
        return [
            *layers[:start],
            self._write_layer(self._merged(layers[start:], schema), schema),
        ]

    def _write_layer(self, rows: DataFrame, schema: str) -> dict:
        path = self._versions.new_data_path("layer")
        rows.write.parquet(path)
        return {
            "path": self._versions.relative(path),
            "bytes": estimate_source_bytes(self._scan(path, schema)),
        }

    def _scan(self, path: str, schema: str) -> DataFrame:
        return read_parquet(self.spark, self._versions.absolute(path), schema=schema)

    def _merged(
        self, layers: list[dict], schema: str, only: DataFrame | None = None
    ) -> DataFrame:
        layer_dfs = [self._scan(layer["path"], schema) for layer in layers]
        columns = layer_dfs[0].columns
        rows = union_all(
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(layer_dfs)
        )
        if only is not None:
            rows = lookup_join(rows, only, only.columns, "left_semi")
        if len(layer_dfs) > 1:
            latest_values = (
                F.max_by(name, "_layer").alias(name)
                for name in columns
                if name not in self.keys
            )
            rows = rows.groupBy(*self.keys).agg(*latest_values)
        return rows.select(*columns)
