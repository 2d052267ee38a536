"""Pack tokenized documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece is in size class k if k pieces of its length fit in a sequence but k + 1 do not. A class-k
sequence takes the next k pieces of that class. Each task can therefore pack its own documents in a
single pass, with one open sequence per class and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chargelens.llm.batches import slice_batches
from chargelens.llm.corpus import DOC_ID, TEXT, select_id_and_text
from chargelens.llm.vocabulary import Vocabulary

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKENS_PER_BATCH = 1 << 21
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in (DOC_ID, "doc_tokens", "start", "length")),
        ("ids", pa.binary()),
        *((name, pa.int64()) for name in ("sequence_id", "offset")),
    ]
)


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = 2048,
    max_slack: float = 0.03,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is encoded as its token ids followed by ``eos_id``, for ``doc_tokens`` tokens in total.
    A null text produces only ``eos_id``, and duplicate rows are packed separately. A piece covers
    ``length`` tokens from ``start``, stored in ``ids`` as little-endian unsigned 32-bit integers. It is
    placed at ``offset`` in sequence ``sequence_id``, whose pieces are contiguous. Sequence ids are unique
    but not consecutive.

    Documents are split according to `compute_piece_lengths`. The result depends only on how rows are
    partitioned, so a retried task produces the same sequences.
    """
    if capacity < 1:
        raise ValueError(f"A sequence holds at least one token, not {capacity}.")

    def tokenize_and_split(batch: pa.RecordBatch) -> Iterator[Piece]:
        encoded = vocabulary.encode(batch[TEXT])
        ends = encoded.offsets.to_numpy()[1:]
        ids = np.insert(encoded.values.to_numpy(), ends, eos_id).astype(_TOKEN_ID_DTYPE)
        position = 0
        for doc_id, num_tokens in zip(
            batch[DOC_ID].to_pylist(), (np.diff(ends, prepend=0) + 1).tolist()
        ):
            start = 0
            for length in compute_piece_lengths(num_tokens, capacity, max_slack):
                yield Piece(
                    doc_id,
                    num_tokens,
                    start,
                    length,
                    ids[position : position + length].tobytes(),
                )
                start = start + length
                position = position + length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = slice_batches(batches)
        if (first_batch := next(sliced_batches, None)) is None:
            return
        pieces = chain.from_iterable(
            map(tokenize_and_split, chain([first_batch], sliced_batches))
        )
        sequences_with_ids = zip(
            count(first_batch["partition"][0].as_py() << 32),
            pack_harmonic_bins(pieces, capacity),
        )
        while sequences := list(
            islice(sequences_with_ids, _TOKENS_PER_BATCH // capacity + 1)
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*_assign_offsets(sequences))],
                schema=_PIECE_SCHEMA,
            )

    return (
        select_id_and_text(docs)
        .sortWithinPartitions(DOC_ID, TEXT)
        .withColumn("partition", F.spark_partition_id())
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def compute_piece_lengths(
    num_tokens: int, capacity: int, max_slack: float
) -> Iterator[int]:
    """Yield a document's piece lengths. All but the last are the maximum length for their size class.

    Splitting stops once the remainder needs at most ``max_slack * num_tokens`` tokens of padding. A higher
    ``max_slack`` means fewer splits and more padding; at 1 or above, only documents longer than
    ``capacity`` are split.
    """
    remaining = num_tokens
    while remaining:
        size_class = capacity // remaining
        is_within_slack = (
            size_class and capacity // size_class - remaining <= max_slack * num_tokens
        )
        length = remaining if is_within_slack else capacity // (size_class + 1)
        yield length
        remaining -= length


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Pack pieces into sequences by size class, then repack unfinished bins with first-fit decreasing."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)

    remaining = sorted(
        chain.from_iterable(open_bins.values()), key=lambda piece: -piece.length
    )
    while remaining:
        free_capacity, packed, deferred = capacity, [], []
        for piece in remaining:
            if piece.length <= free_capacity:
                packed.append(piece)
                free_capacity -= piece.length
            else:
                deferred.append(piece)
        yield packed
        remaining = deferred


def _assign_offsets(sequences: Iterable[tuple[int, list[Piece]]]) -> Iterator[tuple]:
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            yield *piece, sequence_id, offset
            offset += piece.length
