"""Builders for small test inputs. All providers, names and amounts are synthetic."""

import io
import uuid
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargelens import columns as c
from chargelens.schema import (
    HEADER_ALIASES,
    FACTS,
    PROCEDURES,
    PROVIDERS,
    TABLE_SCHEMAS,
)
from chargelens.sources.tables import RAW_LINE_SCHEMA
from chargelens.storage.files import locate_in_task
from chargelens.storage.scratch import new_scratch_path

Rows = Iterable[Sequence | Mapping]


def write_parquet(path: Path | str, rows: Rows, schema: StructType | str) -> str:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def table(spark: SparkSession, rows: Rows, schema: StructType | str) -> DataFrame:
    """Create a Parquet-backed DataFrame so that it has size statistics, as real inputs do."""
    path = write_parquet(
        locate_in_task(new_scratch_path(spark, "input"))[1], rows, schema
    )
    return spark.read.schema(schema).parquet(path)


def write_stream_input(
    input_dir: Path, rows: Rows, schema: StructType | str = RAW_LINE_SCHEMA
) -> None:
    """Write a new Parquet file to a stream's input directory."""
    write_parquet(input_dir / f"{uuid.uuid4().hex}.parquet", rows, schema)


def make_raw_line(**overrides) -> dict:
    """Build a loadable raw row. Override keys are the lowercased constant names in `chargelens.columns`."""
    values = {
        "npi": "0000000001",
        "last_name": "Abel",
        "specialty": "Heart",
        "code": "99213",
        "zip": "00501",
        "state": "FL",
        "place": "O",
        "beneficiaries": "11",
        "services": "20",
        "submitted": "200",
        "allowed": "100",
        "payment": "80",
        "published_at": datetime(2025, 3, 3),
        "received_at": datetime(2025, 3, 3, 1),
    } | overrides
    columns = {getattr(c, name.upper()): value for name, value in values.items()}
    return {
        HEADER_ALIASES.get(name, [name])[0]: value for name, value in columns.items()
    }


def make_raw_table(spark: SparkSession, *lines: dict) -> DataFrame:
    return table(spark, lines, RAW_LINE_SCHEMA)


def make_fact(**overrides) -> dict:
    """Build a typed fact row with a default markup of 2. Overrides work as in `make_raw_line`."""
    values = {
        "npi": "1",
        "code": "99213",
        "zip": "00501",
        "services": 20.0,
        "submitted": 200.0,
        "allowed": 100.0,
        "payment": 80.0,
    } | overrides
    return {getattr(c, name.upper()): value for name, value in values.items()}


def make_fact_table(spark: SparkSession, facts: Iterable[dict]) -> DataFrame:
    """Build a fact table, defaulting each fact ID to its 1-based row number."""
    rows = [{c.FACT_ID: fact_id} | row for fact_id, row in enumerate(facts, start=1)]
    return table(spark, rows, TABLE_SCHEMAS[FACTS])


def make_provider_table(
    spark: SparkSession, specialties: Mapping[str, str | None]
) -> DataFrame:
    rows = [
        {c.NPI: npi, c.SPECIALTY: specialty} for npi, specialty in specialties.items()
    ]
    return table(spark, rows, TABLE_SCHEMAS[PROVIDERS])


def make_procedure_table(spark: SparkSession, *codes: str) -> DataFrame:
    return table(spark, [(code, None) for code in codes], TABLE_SCHEMAS[PROCEDURES])


def make_archive(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()
