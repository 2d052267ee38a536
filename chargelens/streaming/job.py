"""Base class for streaming jobs: output and checkpoint locations, and run modes."""

import math
import posixpath
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from chargelens.errors import ConcurrentUpdate
from chargelens.session import get_shuffle_partitions
from chargelens.storage import files
from chargelens.storage.files import escape_glob, read_parquet
from chargelens.storage.scratch import (
    with_scratch_cleanup,
    new_scratch_path,
    estimate_source_bytes,
)

# State grows with key cardinality, so use RocksDB to keep it on disk and off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BYTES_PER_STATE_PARTITION = 8 << 20
_SPLIT_FILES_PER_BATCH = 3
_MAX_ROWS_PER_SPLIT_FILE = 100_000
_MAX_TRIAL_FILES = 64
_MAX_FILES_PER_BATCH = 4096
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoints in one folder."""

    # Schema of the columns read from the input stream.
    FEED_SCHEMA: StructType | str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        # Spark config for this job's queries only. Values set on the session take precedence.
        self.settings = {
            key: spark.conf.get(key, value) for key, value in _STATE_SETTINGS.items()
        }

    @abstractmethod
    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def read_feed(self, folder: str, **options) -> DataFrame:
        """Read the Parquet files that land in ``folder`` as a stream, regardless of file age."""
        reader = self.spark.readStream.schema(self.FEED_SCHEMA)
        return reader.options(maxFileAge="36500d", **options).parquet(
            escape_glob(folder)
        )

    def start(self, feed: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the job. ``trigger`` is passed to `DataStreamWriter.trigger`."""
        queries = []
        with _QUERY_START_LOCK, _temporary_conf(self.spark, self.settings):
            for name, writer in self.writers(feed).items():
                configured_writer = writer.trigger(**trigger) if trigger else writer
                queries.append(
                    configured_writer.start(
                        checkpointLocation=f"{self.folder}/progress/{name}"
                    )
                )
        return queries

    def catch_up(self, feed: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(feed, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def replay(self, table_path: str, num_batches: int = 3) -> None:
        """Backfill a new job from a full Parquet table in about ``num_batches`` micro-batches.

        Very large tables use more batches, which bounds the work repeated after a failure.
        The first batch runs separately, so a job that cannot resume from its checkpoint
        fails fast instead of at its first restart hours later.
        """
        table_path = self._in_enough_files(table_path, num_batches)
        source_df = read_parquet(self.spark, table_path, schema=self.FEED_SCHEMA)

        # Every batch commits every state partition, so small tables use only one partition per core.
        cores = self.spark.sparkContext.defaultParallelism
        target_partitions = max(
            cores, estimate_source_bytes(source_df) // _BYTES_PER_STATE_PARTITION
        )
        num_partitions = min(target_partitions, get_shuffle_partitions(self.spark))
        self.settings.setdefault("spark.sql.shuffle.partitions", str(num_partitions))

        file_names = sorted(
            posixpath.basename(unquote(uri)) for uri in source_df.inputFiles()
        )
        files_per_batch = min(
            math.ceil(len(file_names) / num_batches), _MAX_FILES_PER_BATCH
        )
        trial_pattern = ",".join(
            map(escape_glob, file_names[: min(files_per_batch, _MAX_TRIAL_FILES)])
        )
        self.catch_up(self.read_feed(table_path, pathGlobFilter=f"{{{trial_pattern}}}"))
        self.catch_up(self.read_feed(table_path, maxFilesPerTrigger=files_per_batch))

    def _in_enough_files(self, table_path: str, num_batches: int) -> str:
        """Return ``table_path``, or a split copy if it has too few files, since batches read whole files."""
        source_df = read_parquet(self.spark, table_path, schema=self.FEED_SCHEMA)
        if len(source_df.inputFiles()) >= num_batches:
            return table_path
        rows_per_file = math.ceil(
            source_df.count() / (num_batches * _SPLIT_FILES_PER_BATCH)
        )
        split_path = new_scratch_path(self.spark, "feed")
        source_df.write.option(
            "maxRecordsPerFile", min(rows_per_file, _MAX_ROWS_PER_SPLIT_FILE)
        ).parquet(split_path)
        return split_path

    def _append_to(self, name: str, rows: DataFrame) -> DataStreamWriter:
        """Return a writer for Spark's file sink, whose metadata log ensures exactly-once output."""
        return rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )

    def _append_batches(
        self, name: str, feed: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        """Return a writer that appends ``transform(batch)``, for logic that must inspect each batch first.

        Each batch is staged in a hidden folder and then renamed to its batch ID for exactly-once output.
        """

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            target_path = f"{self.folder}/{name}/batch={batch_id}"
            if not files.exists(self.spark, target_path):
                staging_path = f"{self.folder}/{name}/_draft-{uuid.uuid4().hex}"
                transform(batch_df).write.parquet(staging_path)
                if not files.rename_if_absent(self.spark, staging_path, target_path):
                    raise ConcurrentUpdate(f"{target_path} could not be published.")

        return feed.writeStream.foreachBatch(with_scratch_cleanup(append_batch))

    def _appended(self, name: str, schema: StructType | str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if files.exists(self.spark, f"{path}/_spark_metadata"):
            # Spark only finds the sink's metadata log at the unescaped path, and then skips glob expansion.
            return self.spark.read.schema(schema).parquet(path)
        return read_parquet(self.spark, path, schema=schema).drop("batch")


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``. A streaming query copies the session config when it starts."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
