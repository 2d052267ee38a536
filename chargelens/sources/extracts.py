"""Read CSV or ZIP extracts of any size from a file system."""

import io
import shutil
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from os import PathLike
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from chargelens.errors import UnusableSource
from chargelens.frames import union_all
from chargelens.operators.standardize import resolve_aliases
from chargelens.schema import resolve_header_positions, find_missing_required_fields
from chargelens.sources.archives import (
    BLOCK_BYTES,
    CORRUPT_ARCHIVE_ERRORS,
    open_csv,
    read_headers,
)
from chargelens.storage.faults import StoredFile, storage_faults
from chargelens.storage.files import escape_glob, locate_in_task, make_folder
from chargelens.storage.scratch import new_scratch_path

# Embedded quotes are escaped by doubling, and backslashes are literal. With Spark's default escape
# character, a field ending in a backslash would be merged with the next field.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_INVENTORY = pa.schema(
    {"path": pa.string(), "headers": pa.list_(pa.string()), "problem": pa.string()}
)


def read_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV files that share a layout as string columns, keeping the original header names."""
    return spark.read.options(**CSV_DIALECT, inferSchema=False).csv(_as_list(paths))


def read_extracts(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the fifteen standard fields as strings from the CSV files and archives at ``paths``.

    Paths may be files, directories or globs. Tasks stream each archive's CSV member to scratch storage,
    where Spark can split it like any CSV file. Files with identical headers share a single scan.

    Raises `UnusableSource` for a corrupt archive, an archive without a CSV, or a missing key header,
    any of which would otherwise overwrite the warehouse's fact table with incomplete data.
    """
    dfs = []
    for (headers, error), csv_paths in _group_files_by_layout(
        spark, _as_list(paths)
    ).items():
        if error is None and find_missing_required_fields(headers):
            error = f"no header for {', '.join(find_missing_required_fields(headers))}"
        if error:
            raise UnusableSource(f"Cannot load {min(csv_paths)}: {error}.")
        patterns = [escape_glob(path) for path in csv_paths]
        dfs.append(
            spark.read.options(**CSV_DIALECT).csv(
                patterns, schema=_build_string_schema(headers)
            )
        )
    return union_all(map(resolve_aliases, dfs))


def _build_string_schema(headers: Sequence[str]) -> StructType:
    """Build an all-string schema. Unmapped headers may be duplicate or empty, so get positional names."""
    mapped = set(resolve_header_positions(headers).values())
    names = (
        name if position in mapped else f"_{position}"
        for position, name in enumerate(headers)
    )
    return StructType([StructField(name, StringType()) for name in names])


def _group_files_by_layout(
    spark: SparkSession, paths: list[str]
) -> dict[tuple, list[str]]:
    """Group file paths by (headers, error). Collects only one row per file, like Spark's own file listing."""
    listing = [
        (unquote(uri),)
        for uri in spark.read.format("binaryFile").load(paths).inputFiles()
    ]
    if not listing:
        raise UnusableSource(f"There are no files at {', '.join(paths)}.")
    staging = new_scratch_path(spark, "extracted")
    make_folder(spark, staging)
    inspect = partial(_inspect_files, staging=staging)
    files_df = spark.createDataFrame(listing, "path string").mapInArrow(
        inspect, from_arrow_schema(_INVENTORY)
    )
    paths_by_layout = defaultdict(list)
    for path, headers, error in files_df.collect():
        paths_by_layout[tuple(headers or ()), error].append(path)
    return paths_by_layout


def _inspect_files(
    batches: Iterable[pa.RecordBatch], staging: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_inspect_file(path, staging) for path in batch["path"].to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, _INVENTORY)


def _inspect_file(path: str, staging: str) -> dict:
    """Return a file's CSV path and its headers or error, extracting archives to ``staging`` as needed."""
    fs, fs_path = locate_in_task(path)
    with io.BufferedReader(StoredFile(fs.open_input_file(fs_path))) as source:
        try:
            body, member_name = open_csv(source)
            if body is None:
                return {"path": path, "problem": "the archive holds no CSV file"}
            headers = read_headers(body)
            if member_name and not find_missing_required_fields(headers):
                body.seek(0)
                # Use a unique file name per attempt so that task retries cannot conflict.
                extracted_path = f"{staging}/{uuid.uuid4().hex}.csv"
                target_fs, target_path = locate_in_task(extracted_path)
                with storage_faults():
                    target = StoredFile(target_fs.open_output_stream(target_path))
                with target:
                    shutil.copyfileobj(body, target, BLOCK_BYTES)
                return {"path": extracted_path, "headers": headers}
        except CORRUPT_ARCHIVE_ERRORS as error:
            return {"path": path, "problem": f"it cannot be unpacked ({error})"}
    return {"path": path, "headers": headers}


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return (
        [str(paths)]
        if isinstance(paths, (str, PathLike))
        else [str(path) for path in paths]
    )
