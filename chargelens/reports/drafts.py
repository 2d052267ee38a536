"""Generate model drafts in parallel across small Spark tasks, with rate limiting and caching."""

import hashlib
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.storage import files
from chargelens.storage.files import locate_in_task
from chargelens.storage.scratch import materialize_with_metrics, new_scratch_path

_CALLS_PER_TASK = 100


class NarrativeModel(Protocol):
    """A callable that drafts a narrative from an anomaly's JSON. It is serialized and sent to the executors."""

    name: str

    def __call__(self, context_json: str) -> str: ...


@dataclass(frozen=True)
class CallLimits:
    """Cluster-wide rate and concurrency limits for model calls. Concurrency defaults to one call per core."""

    per_second: float = 50
    concurrent: int | None = None


def with_drafts(
    rows: DataFrame,
    request: Column,
    model: NarrativeModel,
    limits: CallLimits,
    folder: str | None = None,
) -> DataFrame:
    """Add a ``draft`` struct with the model's response to ``request`` (``text``) or its error (``failure``).

    Each draft is cached as it arrives, in ``folder`` or in scratch storage by default. A retried task,
    or a later run with the same folder, only calls the model for requests that are not yet cached.
    """
    spark = rows.sparkSession
    folder = files.qualify_path(spark, str(folder or new_scratch_path(spark, "drafts")))
    materialized, metrics = materialize_with_metrics(rows, rows=F.count("*"))
    num_partitions = metrics["rows"] // _CALLS_PER_TASK + 1
    num_partitions = min(
        max(num_partitions, spark.sparkContext.defaultParallelism),
        limits.concurrent or metrics["rows"] + 1,
    )
    min_interval = (
        min(num_partitions, spark.sparkContext.defaultParallelism) / limits.per_second
    )

    @F.pandas_udf("text string, failure string")
    def generate_drafts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        drafter = _RateLimitedDrafter(model, folder, min_interval)
        for requests in batches:
            yield pd.DataFrame(
                map(drafter.draft, requests), columns=["text", "failure"]
            )

    # Mark the UDF nondeterministic so that filter pushdown never duplicates a model call.
    return materialized.repartition(num_partitions).withColumn(
        "draft", generate_drafts.asNondeterministic()(request)
    )


class _RateLimitedDrafter:
    """Per-task model client that caches drafts and starts calls at least ``min_interval`` seconds apart."""

    def __init__(self, model: NarrativeModel, folder: str, min_interval: float) -> None:
        self.model = model
        self.pause = min_interval
        self.next_call = time.monotonic()
        self.system, self.folder = locate_in_task(folder)

    def draft(self, request: str) -> tuple[str | None, str | None]:
        cache_key = hashlib.sha256(f"{self.model.name}\n{request}".encode()).hexdigest()
        shard_dir = f"{self.folder}/{cache_key[:2]}"
        if self.system.get_file_info(f"{shard_dir}/{cache_key}").is_file:
            with self.system.open_input_stream(
                f"{shard_dir}/{cache_key}"
            ) as cache_file:
                return cache_file.read().decode(), None

        text, failure = self._ask(request)
        if text:
            self.system.create_dir(shard_dir)
            temp_path = f"{shard_dir}/.{uuid.uuid4().hex}"
            with self.system.open_output_stream(temp_path) as stream:
                stream.write(text.encode())
            self.system.move(temp_path, f"{shard_dir}/{cache_key}")
        return text, failure

    def _ask(self, request: str) -> tuple[str | None, str | None]:
        time.sleep(max(0.0, self.next_call - time.monotonic()))
        self.next_call = time.monotonic() + self.pause
        try:
            text = self.model(request).strip().encode(errors="replace").decode()
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"
        return text or None, None
