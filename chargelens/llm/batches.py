"""Helpers for processing Arrow text batches in size-bounded slices within Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chargelens.llm.corpus import TEXT, sanitized_text

SLICE_BYTES = 8 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly one slice, unless the session already sets a batch size.

    Executors hold several off-heap copies of each batch, and Spark's default is ten times this size.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def byte_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
    # Idle Python workers stay alive and would otherwise retain Arrow's pooled memory.
    pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `byte_slices` to its text column."""
    for batch in batches:
        for row_slice in byte_slices(batch[TEXT], max_bytes):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to the sanitized text as an Arrow UDF, returning one value per whole text."""

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in byte_slices(texts)]
        )

    return text_udf(sanitized_text(text))


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous, read-only byte buffer and the offsets of a string array with no nulls."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array without copying the byte buffer. Inverse of `strings_to_buffers`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64, copy=False))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
