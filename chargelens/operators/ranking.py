"""Exact row numbers and ranks for groups of any size.

A window function sorts each group in a single task. Here rows are range-partitioned instead, so a
large group spans many partitions. Each partition numbers its rows locally, and a small table of
partition sizes supplies the offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.operators.groups import MAX_COLLECTED_ROWS
from chargelens.operators.joins import lookup_join_aggregate
from chargelens.storage.scratch import materialize

POSITION = "position"
RANK = "rank"
GROUP_ROWS = "group_rows"


def with_position(
    rows: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_rows``, the group's size.

    ``order_by`` should break all ties between distinct rows. The ``within`` columns must be non-null.
    """
    if not within:
        return with_position(
            rows.withColumn("_all", F.lit(True)), order_by, ["_all"]
        ).drop("_all")
    return _with_slice_positions(rows, order_by, within).select(
        *rows.columns, POSITION, GROUP_ROWS
    )


def with_descending_rank(
    rows: DataFrame, value: str, id_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` (1 plus the number of rows in the group with a greater ``value``) and ``group_rows``.

    The unique ``id_col`` lets a run of tied values span partitions. Such a run ends every partition
    it spans except the last, so each partition's final value is enough to find where the run starts.
    """
    numbered = _with_slice_positions(
        rows, [F.desc(value), id_col], within, F.min(value).alias("_final")
    )
    boundary_runs = (
        numbered.where(F.col(value) == F.col("_final"))
        .groupBy(*within, value)
        .agg(F.min(POSITION).alias("_run_start"))
    )
    local_run_start = F.min(POSITION).over(Window.partitionBy("_slice", *within, value))
    return lookup_join_aggregate(
        numbered, boundary_runs, [*within, value], "left"
    ).select(
        *rows.columns, F.coalesce("_run_start", local_run_start).alias(RANK), GROUP_ROWS
    )


def top_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    max_gathered: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Return the top ``limit`` rows with ``position`` and ``group_rows``, the number of rows returned.

    Each partition computes a local top-N, and only the final rows are numbered in a single task.
    If ``limit`` exceeds ``max_gathered``, all rows are numbered by `with_position` instead.
    """
    if limit > max_gathered:
        top_n = with_position(rows, order_by).where(F.col(POSITION) <= limit)
        position_and_count = F.col(POSITION).cast("int"), F.least(
            GROUP_ROWS, F.lit(limit)
        )
    else:
        top_n = rows.orderBy(*order_by).limit(limit)
        position_and_count = F.row_number().over(Window.orderBy(*order_by)), F.count(
            "*"
        ).over(Window.partitionBy())
    return top_n.withColumns(dict(zip((POSITION, GROUP_ROWS), position_and_count)))


def _with_slice_positions(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Add the partition id (``_slice``), position, group size, and ``aggregates`` per partition and group."""
    # Materialize so that the offsets and the rows come from the same range partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*within)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    offsets = (
        partitioned.groupBy("_slice", *within)
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"), *aggregates)
        .withColumns(
            {
                "_offset": preceding_rows + 1 - F.col("_first"),
                GROUP_ROWS: F.sum("_rows").over(group_window),
            }
        )
    )
    with_offsets = lookup_join_aggregate(partitioned, offsets, ["_slice", *within])
    return with_offsets.withColumn(POSITION, F.col("_serial") + F.col("_offset"))
