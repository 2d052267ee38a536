"""Data profiling for extracts before they are loaded."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.errors import ChargeLensError
from chargelens.frames import explode_structs, make_struct, create_status_df, union_all
from chargelens.functions.choosing import most_frequent
from chargelens.functions.numbers import total, total_if
from chargelens.storage.scratch import estimate_task_count

# Bytes of text that a scan task buffers before counting values.
_BLOCK_BYTES = 32 << 20
# On-disk input bytes per aggregation task. Distinct values take far more space in memory.
_STORED_BYTES_PER_TASK = 4 << 20

# Maps each dimension attribute to the key that should determine it and to its own column.
_ATTRIBUTES = {
    "last_name": (c.NPI, c.LAST_NAME),
    "first_name": (c.NPI, c.FIRST_NAME),
    "credential": (c.NPI, c.CREDENTIAL),
    "specialty": (c.NPI, c.SPECIALTY),
    "description": (c.CODE, c.DESCRIPTION),
    "state": (c.ZIP, c.STATE),
}


def profile_text_columns(raw: DataFrame) -> DataFrame:
    """Profile nulls, blanks, padding, cardinality and the most frequent value of each string column in one scan.

    A column may have as many distinct values as rows, so values are pre-aggregated per block and the
    number of aggregation tasks scales with table size. This keeps per-task memory roughly constant.
    """
    string_columns = [name for name, dtype in raw.dtypes if dtype == "string"]
    if not string_columns:
        raise ChargeLensError("The table has no text column to profile.")
    row_count = F.col("rows")
    is_populated = F.isnotnull("filled")
    value_counts = (
        raw.select(string_columns)
        .mapInArrow(_count_column_values, "position long, cell string, rows long")
        .withColumn("value", F.trim("cell"))
        .select(
            "position",
            "value",
            row_count,
            (F.col("value") != F.col("cell")).alias("is_padded"),
        )
        .repartition(
            estimate_task_count(raw, _STORED_BYTES_PER_TASK), "position", "value"
        )
        .groupBy("position", "value")
        .agg(
            F.sum(row_count).alias("rows"),
            total_if(F.col("is_padded"), row_count).alias("padded"),
        )
    )
    # Placeholder rows supply the column names and ensure every column is reported, even for an empty table.
    placeholders = create_status_df(
        raw.sparkSession, enumerate(string_columns), "position long, column_name string"
    )
    return (
        union_all([value_counts, placeholders])
        .withColumn("filled", F.nullif("value", F.lit("")))
        .groupBy("position")
        .agg(
            F.max("column_name").alias("column_name"),
            total_if(F.isnull("value"), row_count).alias("null_rows"),
            total_if(F.col("value") == "", row_count).alias("blank_rows"),
            total_if(is_populated, row_count).alias("filled_rows"),
            total_if(is_populated, F.col("padded")).alias("padded_rows"),
            F.count("filled").alias("distinct_values"),
            F.max(F.length("filled")).alias("max_length"),
            most_frequent("filled", "rows").alias("top_value"),
            F.max(F.when(is_populated, row_count).otherwise(0)).alias("top_rows"),
        )
        .drop("position")
    )


def find_dimension_conflicts(lines: DataFrame) -> DataFrame:
    """Return keys with conflicting values for a dimension attribute. A load would keep only one value."""
    attribute_values = lines.select(
        explode_structs(
            make_struct(attribute=label, key_value=F.col(key), value=F.col(column))
            for label, (key, column) in _ATTRIBUTES.items()
        )
    )
    return (
        attribute_values.where(F.isnotnull("value"))
        .groupBy("attribute", "key_value", "value")
        .count()
        # Spark uses a sort-based aggregate here, which is fastest with the highest-cardinality key first.
        .groupBy("key_value", "attribute")
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum("count").alias("lines"),
            most_frequent("value", "count").alias("top_value"),
            F.max("count").alias("top_lines"),
        )
        .where(F.col("distinct_values") > 1)
        .select(
            "attribute",
            "key_value",
            "distinct_values",
            "lines",
            "top_value",
            "top_lines",
        )
    )


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Compute control totals by state to detect fields dropped, shifted, truncated or recast in a transfer."""
    return lines.groupBy(F.coalesce(c.STATE, F.lit(c.UNKNOWN)).alias("state")).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col(c.ZIP).startswith("0")).alias("zero_led_zips"),
        total(F.length(c.LAST_NAME)).alias("name_chars"),
        total(F.length(c.DESCRIPTION)).alias("description_chars"),
        total(c.PAYMENT).alias("total_payment"),
    )


def _count_column_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield value counts, including nulls, for each block and column position."""
    for block in _buffer_batches(batches):
        for position, column in enumerate(block.columns):
            values, counts = column.value_counts().flatten()
            yield pa.record_batch(
                {
                    "position": pa.repeat(position, len(values)),
                    "cell": values,
                    "rows": counts,
                }
            )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
