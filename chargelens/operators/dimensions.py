"""Build the provider, procedure and geography dimensions of a release.

Lines with the same key may have conflicting attributes. Conflicts are resolved by sort order, so
the result is independent of input order and duplicates. ``within`` adds grouping columns to build
a separate dimension per group, such as one per state.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.functions.choosing import min_struct
from chargelens.schema import DIMENSION_KEYS, GEOGRAPHY, PROCEDURES, PROVIDERS

IS_NEW = "is_new"


def build_providers(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per NPI, taking all attributes from the line that sorts first by those attributes."""
    return (
        lines.groupBy(c.NPI, *within)
        .agg(min_struct(*c.PROVIDER_ATTRIBUTES).alias("line"))
        .select(*within, c.NPI, *(f"line.{name}" for name in c.PROVIDER_ATTRIBUTES))
    )


def build_procedures(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per procedure code, with the description that sorts first."""
    return _min_value_per_key(lines, [*within, c.CODE], c.DESCRIPTION)


def build_geography(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per ZIP code, with the state that sorts first."""
    return _min_value_per_key(lines, [*within, c.ZIP], c.STATE)


def insert_new(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows unchanged, plus the incoming rows with new keys, flagged ``is_new``."""
    new_rows = incoming.join(existing.select(*keys), list(keys), "left_anti")
    return existing.withColumn(IS_NEW, F.lit(False)).unionByName(
        new_rows.withColumn(IS_NEW, F.lit(True))
    )


def build_dimensions(
    lines: DataFrame, existing: Mapping[str, DataFrame], within: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return the three dimensions by table name, adding new keys from ``lines`` to any ``existing`` tables."""
    tables = {
        PROVIDERS: build_providers(lines, within),
        PROCEDURES: build_procedures(lines, within),
        GEOGRAPHY: build_geography(lines, within),
    }
    for name, dimension in existing.items():
        tables[name] = insert_new(
            dimension, tables[name], [*within, DIMENSION_KEYS[name]]
        ).drop(IS_NEW)
    return tables


def _min_value_per_key(
    lines: DataFrame, keys: Sequence[str], attribute: str
) -> DataFrame:
    # min() on strings forces a sort-based aggregate, so drop the many duplicates with a hash aggregate first.
    deduplicated = lines.select(*keys, attribute).distinct()
    return deduplicated.groupBy(*keys).agg(F.min(attribute).alias(attribute))
