"""Aggregates that select one row per group. Partial aggregation before the shuffle keeps hot keys cheap."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_struct(*col_names: str) -> Column:
    """Return the minimum struct of the given columns, ordering nulls last."""
    fields = []
    for name in col_names:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.min(F.struct(*fields))


def max_struct(*col_names: str) -> Column:
    """Return the maximum struct of the given columns, treating null as the lowest value."""
    return F.max(F.struct(*col_names))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null ``value_col`` with the highest ``count_col``, breaking ties by smallest value."""
    sort_key = F.struct(-F.col(count_col), F.col(value_col))
    return F.min(F.when(F.isnotnull(value_col), sort_key))[value_col]
