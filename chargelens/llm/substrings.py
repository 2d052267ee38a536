"""Deduplicate passages across a corpus by hashing content-defined chunks.

In a large corpus, nearly every five-word chunk also occurs elsewhere by chance. Each chunk is therefore
hashed together with the following chunks (a "run"), so a duplicate digest identifies a duplicate passage.
Digests are 64 bits and are compared together with the run length.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chargelens.llm.batches import strings_to_buffers, slice_batches
from chargelens.llm.chunking import hash_chunk_runs
from chargelens.llm.corpus import (
    DOC_ID,
    ROW_KEY,
    TEXT,
    join_on_row_key,
    update_char_counts,
    row_key,
    sanitized_text,
)
from chargelens.storage.scratch import materialize, release

MIN_WORDS = 25

# ``is_shared``: another document has the same digest. ``is_later``: an earlier document has it.
# ``is_asking``: the batch's first run with this digest, which represents it in the cross-batch comparison.
_RUN_SCHEMA = (
    "id_key long, text_key long, digest long, start int, size int, "
    "is_shared boolean, is_later boolean, is_asking boolean"
)
_COUNT_COLUMNS = ("repeated_chars", "removed_chars", "removed_passages")
_EDIT_TYPE = pa.struct(
    [(TEXT, pa.string()), *((name, pa.int64()) for name in _COUNT_COLUMNS)]
)


def deduplicate_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, and duplicate and removal counts for every row.

    A passage of at least ``min_words`` words is kept in the first document containing it (by id, nulls last)
    and removed from all others. Passages that repeat only within one document are kept. Only whole chunks
    are removed, so about six words remain at either end. Passages of at least ``min_words`` + 26 words
    (51 by default) are always detected. Unlike the other two counts, ``repeated_chars`` also includes
    the occurrence in the first document.

    Null texts and texts shorter than ``min_words`` are unchanged. Rows with the same id and text are
    treated as one document and get the same result.
    """
    counts = (
        F.coalesce(f"edit.{name}", F.lit(0)).alias(name) for name in _COUNT_COLUMNS
    )
    return _deduplicate_passages(docs, min_words).select(
        f"doc.{DOC_ID}", f"doc.{TEXT}", *counts
    )


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Deduplicate the text of ``docs`` as in `deduplicate_passages`, dropping rows that become blank."""
    is_emptied = F.coalesce(~F.col(f"edit.{TEXT}").rlike(r"\S"), F.lit(False))
    return update_char_counts(
        _deduplicate_passages(docs, min_words).where(~is_emptied).select("doc.*")
    )


def _deduplicate_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Return each row as a ``doc`` struct with deduplicated text, plus an ``edit`` describing any changes."""
    # Mark the UDF nondeterministic so a downstream filter doesn't make Spark evaluate it twice.
    deduplicate_udf = F.arrow_udf(
        _deduplicate_texts, from_arrow_type(_EDIT_TYPE)
    ).asNondeterministic()
    affected_text = F.when(F.isnotnull("runs"), sanitized_text(f"doc.{TEXT}"))
    edited_df = join_on_row_key(
        docs, _find_duplicate_runs(docs, min_words), "left"
    ).select("doc", deduplicate_udf(affected_text, "runs").alias("edit"))
    return edited_df.withColumn(
        "doc", F.col("doc").withField(TEXT, F.coalesce(f"edit.{TEXT}", f"doc.{TEXT}"))
    )


def _find_duplicate_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Return a materialized DataFrame of each document's ``runs`` that occur more than once."""
    if min_words < 1:
        raise ValueError(f"A passage has at least one word, not {min_words}.")

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_hash_batch(batch, min_words) for batch in slice_batches(batches))

    runs = materialize(
        docs.select(*row_key(), sanitized_text().alias(TEXT)).mapInArrow(
            hash_partition, _RUN_SCHEMA
        ),
        "runs",
    )
    # Each batch sends one representative per digest, which limits skew: even a passage found in every
    # document accounts for only one of the thousands of rows that a batch shuffles.
    digest_window = Window.partitionBy("digest", "size").orderBy(*ROW_KEY)
    doc_key = F.struct(*ROW_KEY)
    is_later = F.rank().over(digest_window) > 1
    has_later_duplicate = (F.lead(doc_key).over(digest_window) != doc_key).eqNullSafe(
        True
    )
    representative_runs = runs.where("is_asking").withColumns(
        {
            "is_shared": F.col("is_shared") | is_later | has_later_duplicate,
            "is_later": is_later,
        }
    )
    duplicate_runs = materialize(
        runs.where(~F.col("is_asking"))
        .unionByName(representative_runs.where("is_shared"))
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_set(
                F.struct("digest", "start", "size", "is_shared", "is_later")
            ).alias("runs")
        ),
        "repeats",
    )
    release(runs)
    return duplicate_runs


def _hash_batch(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Hash the batch's chunk runs and flag duplicates within the batch."""
    keys = np.column_stack([batch[name].to_numpy() for name in ROW_KEY])
    keys, row_indices = np.unique(keys, axis=0, return_index=True)
    runs = hash_chunk_runs(
        *strings_to_buffers(batch[TEXT].take(row_indices)), min_words
    )
    group_ids, digests = pd.factorize(runs.digest)
    first_run = np.full(len(digests), len(group_ids))
    last_run = np.zeros(len(digests), np.int64)
    np.minimum.at(first_run, group_ids, np.arange(len(group_ids)))
    np.maximum.at(last_run, group_ids, np.arange(len(group_ids)))
    return pa.record_batch(
        {
            **{name: column[runs.text] for name, column in zip(ROW_KEY, keys.T)},
            "digest": runs.digest,
            "start": runs.start,
            "size": runs.end - runs.start,
            "is_shared": (runs.text[first_run] != runs.text[last_run])[group_ids],
            "is_later": runs.text[first_run][group_ids] != runs.text,
            "is_asking": first_run[group_ids] == np.arange(len(group_ids)),
        }
    )


def _deduplicate_texts(texts: pa.Array, runs: pa.Array) -> pa.Array:
    rows = zip(texts.cast(pa.large_binary()), runs)
    return pa.array(
        [
            (
                _deduplicate_text(text.as_py(), doc_runs.values)
                if doc_runs.is_valid
                else None
            )
            for text, doc_runs in rows
        ],
        _EDIT_TYPE,
    )


def _deduplicate_text(
    content: bytes, runs: pa.StructArray
) -> tuple[str | None, int, int, int]:
    def extract_text(intervals: Iterable[tuple[int, int]]) -> str:
        return b"".join(content[start:end] for start, end in intervals).decode()

    digests, starts, sizes, *flags = map(np.asarray, runs.flatten())
    # Propagate each flag to all runs in the document that have the same digest.
    is_shared, is_later = (
        np.isin(digests, digests[is_flagged]) for is_flagged in flags
    )
    repeated, removed = (
        _merged(starts[mask], sizes[mask]) for mask in (is_shared, is_later)
    )
    boundaries = [
        0,
        *(offset for interval in removed for offset in interval),
        len(content),
    ]
    remaining_text = (
        extract_text(zip(boundaries[::2], boundaries[1::2])) if removed else None
    )
    return (
        remaining_text,
        len(extract_text(repeated)),
        len(extract_text(removed)),
        len(removed),
    )


def _merged(starts: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent runs into (start, end) intervals."""
    starts, ends = np.sort(starts), np.sort(starts + sizes)
    is_interval_start = np.ones(len(starts), bool)
    is_interval_start[1:] = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[is_interval_start].tolist(),
            ends[np.roll(is_interval_start, -1)].tolist(),
        )
    )
