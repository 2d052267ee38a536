"""Standardize all-string extracts with any supported headers into clean, typed service lines.

All transformations are projections or filters, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.functions.cleaning import clean_number, clean_text, is_malformed
from chargelens.functions.legacy_names import CURRENT_NAMES
from chargelens.schema import STANDARD_FIELDS, resolve_header_positions, build_schema
from chargelens.scope import ALL_STATES, Scope
from chargelens.session import built_once

_MEASURE_TYPES = {field.name: field.dataType for field in build_schema(*c.MEASURES)}

_MISSING_KEY_REASONS = {
    c.NPI: "missing_npi",
    c.CODE: "missing_code",
    c.ZIP: "missing_zip",
    c.STATE: "missing_state",
}
_BAD_NUMBER_REASONS = {
    c.BENEFICIARIES: "bad_beneficiaries",
    c.SERVICES: "bad_services",
    c.SUBMITTED: "bad_submitted",
    c.ALLOWED: "bad_allowed",
    c.PAYMENT: "bad_payment",
}


def resolve_aliases(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the fifteen standard fields as raw strings. Missing fields are null."""
    positions = resolve_header_positions(raw.columns)
    source_exprs = {name: f"_{raw.columns.index(name)}" for name in keep}
    for field in STANDARD_FIELDS:
        source_exprs[field] = (
            f"string(_{positions[field]})" if field in positions else "string(NULL)"
        )
    # Reference columns by position because headers may be duplicated or differ only in case.
    positional_df = raw.toDF(*(f"_{position}" for position in range(len(raw.columns))))
    return positional_df.selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in source_exprs.items())
    )


def clean_text_fields(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply `resolve_aliases`, trim text fields and uppercase the state. Measures remain strings."""
    return resolve_aliases(raw, keep).withColumns(_clean_text_columns())


def cast_measures(df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Cast the five measures to numeric types. Malformed values become null, or fail the job if ``strict``."""
    return df.withColumns(_cast_measure_columns(strict))


def standardize(
    raw: DataFrame, keep: Sequence[str] = (), *, strict: bool = False
) -> DataFrame:
    """Convert each raw row to a clean, typed service line, preceded by the unchanged ``keep`` columns."""
    return cast_measures(clean_text_fields(raw, keep), strict=strict)


def in_scope(scope: Scope | str) -> Column:
    """Return a predicate for lines whose state is in ``scope``. A null state never matches."""
    states = Scope.of(scope).states
    return F.col(c.STATE).isin(*states) if states else F.isnotnull(c.STATE)


def has_required_keys() -> Column:
    """Return a predicate for lines with non-null provider, procedure and ZIP keys."""
    return F.isnotnull(c.NPI) & F.isnotnull(c.CODE) & F.isnotnull(c.ZIP)


@built_once
def is_loadable(scope: Scope | str = ALL_STATES) -> Column:
    """Return a predicate for cleaned lines that are in ``scope`` and have all required keys."""
    return in_scope(scope) & has_required_keys()


def get_loadable_lines(
    raw: DataFrame,
    scope: Scope | str = ALL_STATES,
    keep: Sequence[str] = (),
    *,
    strict: bool = False,
) -> DataFrame:
    """Return the standardized lines that are in ``scope`` and have all required keys.

    Measures are cast after filtering, so excluded lines cannot fail the job in ``strict`` mode.
    """
    return cast_measures(
        clean_text_fields(raw, keep).where(is_loadable(scope)), strict=strict
    )


def malformed_measure_count() -> Column:
    """Return an expression that counts the malformed measures in a `clean_text_fields` row."""
    return sum(
        is_malformed(name, data_type).cast("int")
        for name, data_type in _MEASURE_TYPES.items()
    )


def rejected_lines(raw: DataFrame, *, check_numbers: bool = True) -> DataFrame:
    """Return the full raw rows with a missing key or malformed number, listing each failure in ``reasons``."""
    raw_cols = {
        field: raw[position]
        for field, position in resolve_header_positions(raw.columns).items()
    }
    reject_conditions = {
        reason: (
            clean_text(raw_cols[field]).isNull() if field in raw_cols else F.lit(True)
        )
        for field, reason in _MISSING_KEY_REASONS.items()
    }
    if check_numbers:
        reject_conditions |= {
            reason: is_malformed(raw_cols[field], _MEASURE_TYPES[field])
            for field, reason in _BAD_NUMBER_REASONS.items()
            if field in raw_cols
        }
    reasons = F.array_compact(
        F.array(*(F.when(cond, reason) for reason, cond in reject_conditions.items()))
    )
    return raw.where(F.greatest(*reject_conditions.values())).withColumn(
        "reasons", reasons
    )


def rename_legacy_columns(df: DataFrame) -> DataFrame:
    """Rename legacy columns to their current names, skipping any that would collide with another column."""
    names = list(df.columns)
    for position, name in enumerate(names):
        new_name = CURRENT_NAMES.get(name)
        if new_name and new_name.lower() not in (
            existing.lower() for existing in names
        ):
            names[position] = new_name
    return df.toDF(*names)


@built_once
def _clean_text_columns() -> dict[str, Column]:
    cleaned_cols = {
        field: clean_text(field) for field in STANDARD_FIELDS if field not in c.MEASURES
    }
    return cleaned_cols | {c.STATE: F.upper(cleaned_cols[c.STATE])}


@built_once
def _cast_measure_columns(strict: bool) -> dict[str, Column]:
    return {
        name: clean_number(name, data_type, strict=strict)
        for name, data_type in _MEASURE_TYPES.items()
    }
