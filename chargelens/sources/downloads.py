"""Parse service lines from a table of downloaded files, each with its own header layout.

Python only decompresses each file and splits it into line-aligned blocks. The blocks are repartitioned
so that large files are parsed in parallel, then split into records and fields in the JVM.
"""

import io
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chargelens.schema import (
    STANDARD_FIELDS,
    resolve_header_positions,
    find_missing_required_fields,
)
from chargelens.sources.archives import (
    BLOCK_BYTES,
    CORRUPT_ARCHIVE_ERRORS,
    open_csv,
    read_headers,
)

UNREADABLE = "unreadable"
NO_CSV = "no_csv"
MISSING_HEADER = "missing_header"
LOADED = "loaded"

_BATCH_BYTES = 8 * BLOCK_BYTES
_MAX_BUFFERED_BYTES = 64 * BLOCK_BYTES
_BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "member_name": pa.string(),
        "status": pa.string(),
        "headers": pa.list_(pa.string()),
        "positions": pa.list_(pa.int32()),
        "block_no": pa.int32(),
        "text": pa.string(),
    }
)

_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA = rf"({_QUOTED_FIELD}|[^,]*+),"


def resolve_headers(downloads_df: DataFrame) -> DataFrame:
    """Map each standard field to its source header, or null, for every file with a header line."""
    metadata_df = _unpack(downloads_df, with_text=False)
    pairs = F.arrays_zip(F.lit(list(STANDARD_FIELDS)), "headers")
    return metadata_df.select(
        "file_id", F.inline(pairs).alias("field_name", "source_header")
    )


def parse_file_records(downloads_df: DataFrame) -> DataFrame:
    """Parse every record into the fifteen standard fields as raw strings.

    Each row includes its file's ``file_id``, ``member_name`` and ``status``. Files with no records are
    included with ``is_record`` set to false, so a bad file is reported instead of failing the job.
    """
    blocks_df = _unpack(downloads_df, with_text=True).repartition("file_id", "block_no")
    records = F.transform(F.array_remove(F.split("text", "\n"), ""), _split_csv_line)
    projection = ", ".join(
        f"get(record, positions[{i}]) AS {name}"
        for i, name in enumerate(STANDARD_FIELDS)
    )
    return (
        blocks_df.withColumn("records", records)
        .selectExpr(
            "file_id",
            "member_name",
            "status",
            f"inline_outer(transform(records, record -> struct(true AS is_record, {projection})))",
        )
        .fillna({"is_record": False})
    )


def _split_csv_line(line: Column) -> Column:
    # `from_csv` requires a fixed schema, but the column count varies by file.
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote_field)).otherwise(
        F.split(line, ",")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _unpack(downloads_df: DataFrame, *, with_text: bool) -> DataFrame:
    return downloads_df.select("file_id", "file_bytes").mapInArrow(
        partial(_unpack_batches, with_text=with_text), from_arrow_schema(_BLOCK_SCHEMA)
    )


def _unpack_batches(
    batches: Iterable[pa.RecordBatch], with_text: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks, buffered_size = [], 0
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["file_bytes"]):
            metadata, body = _open_download(content.as_py())
            for block_no, text in enumerate(
                _iter_text_blocks(body) if body and with_text else [""]
            ):
                blocks.append(
                    {"file_id": file_id, **metadata, "block_no": block_no, "text": text}
                )
                buffered_size += len(text)
                if buffered_size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)
                    blocks, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _open_download(content: bytes) -> tuple[dict[str, Any], BinaryIO | None]:
    """Return a file's metadata and its CSV stream, if any, positioned after the header line."""
    try:
        body, member_name = open_csv(io.BytesIO(content))
        if body is None:
            return {"status": NO_CSV}, None
        if member_name:
            body = _verify_checksum(body)
    except CORRUPT_ARCHIVE_ERRORS:
        return {"status": UNREADABLE}, None

    headers = read_headers(body)
    metadata = {
        "member_name": member_name,
        "status": MISSING_HEADER if find_missing_required_fields(headers) else LOADED,
    }
    if headers:
        positions = resolve_header_positions(headers)
        metadata["positions"] = [positions.get(field) for field in STANDARD_FIELDS]
        metadata["headers"] = [
            None if i is None else headers[i] for i in metadata["positions"]
        ]
    return metadata, body


def _verify_checksum(member: BinaryIO) -> BinaryIO:
    """Verify the member's checksum up front, so corrupt data yields no lines, and return a rewound stream.

    Only members too large to buffer in memory are decompressed a second time.
    """
    head = member.read(_MAX_BUFFERED_BYTES)
    if len(head) < _MAX_BUFFERED_BYTES:
        return io.BytesIO(head)
    while member.read(BLOCK_BYTES):
        pass
    member.seek(0)
    return member


def _iter_text_blocks(body: BinaryIO) -> Iterator[str]:
    """Yield one or more blocks of complete lines, with line endings normalized to LF."""
    while True:
        block = body.read(BLOCK_BYTES)
        yield (block + body.readline() + b"\n").replace(b"\r\n", b"\n").decode(
            errors="replace"
        )
        if len(block) < BLOCK_BYTES:
            return
