"""Find legacy column names in table, view and index definitions. The SQL is searched, never executed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.functions.legacy_names import (
    CURRENT_NAMES,
    replace_legacy_names,
    legacy_mentions,
    words,
)
from chargelens.operators.graphs import find_nearest_roots
from chargelens.operators.joins import lookup_join


def rewrite_definitions(definitions: DataFrame) -> DataFrame:
    """Rewrite each definition to use the current column names and count the ``replacements``."""
    return definitions.select(
        "object_name",
        replace_legacy_names(F.col("sql_text")).alias("canonical_sql"),
        F.size(legacy_mentions("sql_text")).alias("replacements"),
    )


def find_legacy_names(
    definitions: DataFrame, names: Iterable[str] = CURRENT_NAMES
) -> DataFrame:
    """Return objects that reference any of ``names``, with the sorted ``legacy_names`` found in each."""
    matches = F.sort_array(F.array_distinct(legacy_mentions("sql_text", names)))
    return definitions.select(
        "object_name", "object_kind", matches.alias("legacy_names")
    ).where(F.size("legacy_names") > 0)


def trace_legacy_name_impact(definitions: DataFrame) -> DataFrame:
    """Return objects that use a legacy name and their transitive dependents, with the dependency ``depth``.

    An object depends on every object whose name appears as a token in its definition.
    """
    references = definitions.select(
        F.col("object_name").alias("node"), F.explode(words("sql_text")).alias("target")
    )
    objects = definitions.select(F.col("object_name").alias("target"))
    dependencies = lookup_join(references, objects, ["target"], "left_semi")
    roots = find_legacy_names(definitions).select(F.col("object_name").alias("node"))
    return find_nearest_roots(dependencies, roots).toDF(
        "object_name", "depth", "nearest_root"
    )
