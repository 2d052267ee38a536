"""Small helpers for building DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def make_struct(**fields: Any) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each row into one row per struct, with the struct fields as columns. Use in a `select`."""
    return F.inline(F.array(*structs))


def grain(labels: Mapping[str, str]) -> Column:
    """Label each cube row with its grouping set, e.g. 'state_code', or 'all' for the grand total."""
    grouping_labels = (
        F.when(F.grouping(name) == 0, label) for name, label in labels.items()
    )
    grain_label = F.concat_ws("_", *grouping_labels)
    return F.when(grain_label == "", "all").otherwise(grain_label).alias("grain")


def create_status_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of job status rows without starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
