"""Build the fact table and upsert into it."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.functions.choosing import max_struct
from chargelens.operators.ranking import POSITION, with_position

MERGE_ACTION = "merge_action"

# The latest version of a line is the one that sorts last by these columns.
VERSION_ORDER = (
    c.PUBLISHED_AT,
    c.RECEIVED_AT,
    c.SUBMITTED,
    c.ALLOWED,
    c.PAYMENT,
    c.SERVICES,
    c.BENEFICIARIES,
)


def with_surrogate_ids(rows: DataFrame, name: str) -> DataFrame:
    """Prepend a unique, positive surrogate key column without a shuffle.

    The ids are not consecutive, carry no meaning and are stable only once the rows are written.
    """
    return rows.select((F.monotonically_increasing_id() + 1).alias(name), "*")


def with_dense_ids(rows: DataFrame, name: str) -> DataFrame:
    """Prepend consecutive ids from 1, ordered by all columns with nulls last. Requires a sort."""
    # Break ties by input partition id so that large runs of duplicates can be split across partitions.
    with_partition_id = rows.withColumn("_reader", F.spark_partition_id())
    numbered = with_position(
        with_partition_id, [*map(F.asc_nulls_last, rows.columns), "_reader"]
    )
    return numbered.select(F.col(POSITION).alias(name), *rows.columns)


def select_fact_columns(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each line's keys, place of service and measures. Duplicates are preserved."""
    return lines.select(*c.LINE_IDENTITY, *c.MEASURES, *extra_cols)


def build_facts(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one fact row per line, with a new surrogate id."""
    return with_surrogate_ids(select_fact_columns(lines, *extra_cols), c.FACT_ID)


def get_latest_versions(lines: DataFrame) -> DataFrame:
    """Return the latest version of each line in a batch or stream; ``rows_seen`` counts all versions."""
    return (
        _group_by_line_identity(lines)
        .agg(
            max_struct(*VERSION_ORDER).alias("current"), F.count("*").alias("rows_seen")
        )
        .select(*c.LINE_IDENTITY, "current.*", "rows_seen")
    )


def upsert_facts(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert timestamped ``lines`` into ``facts``, returning one fact per natural key with a new id.

    The latest incoming version replaces any existing fact; otherwise the existing fact with the
    highest id is kept. ``merge_action`` is 'inserted', 'updated' or 'kept'. The inputs are unioned
    and aggregated once, which avoids a join and separate deduplication steps.
    """
    candidates = select_fact_columns(facts, c.FACT_ID).unionByName(
        select_fact_columns(lines, c.PUBLISHED_AT, c.RECEIVED_AT),
        allowMissingColumns=True,
    )
    merged = _group_by_line_identity(
        candidates.withColumn("incoming", F.isnull(c.FACT_ID))
    ).agg(
        max_struct("incoming", c.FACT_ID, *VERSION_ORDER).alias("winner"),
        F.bool_and("incoming").alias("unknown"),
    )
    action = (
        F.when(F.col("unknown"), "inserted")
        .when(F.col("winner.incoming"), "updated")
        .otherwise("kept")
    )
    measures = (f"winner.{name}" for name in c.MEASURES)
    return with_surrogate_ids(
        merged.select(*c.LINE_IDENTITY, *measures, action.alias(MERGE_ACTION)),
        c.FACT_ID,
    )


def _group_by_line_identity(lines: DataFrame) -> GroupedData:
    # Aggregating a struct makes Spark sort by the grouping keys. A leading hash avoids string comparisons.
    return lines.groupBy(F.hash(*c.LINE_IDENTITY).alias("_hash"), *c.LINE_IDENTITY)
