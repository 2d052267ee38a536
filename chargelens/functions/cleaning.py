"""String cleaning and numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

# Validate the format because Spark's casts also accept 'NaN', '1d', hexadecimal and tab padding.
_INTEGER = r"\A[+-]?+[0-9]++\z"
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

# Fast path: nearly all values match these patterns, so they need no cleaning and cannot overflow.
_PLAIN_INTEGER = r"\A[0-9]{1,9}+\z"
_PLAIN_DECIMAL = r"\A[0-9]{1,99}+(?:\.[0-9]*+)?+\z"


def clean_text(text: Column | str) -> Column:
    """Trim spaces (not tabs or non-breaking spaces) and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def clean_number(
    text: Column | str, data_type: DataType, *, strict: bool = False
) -> Column:
    """Parse a string as an int or double, ignoring surrounding spaces and any commas.

    Blank values become null. Anything else that is not a finite number within the range of ``data_type``
    becomes null, or fails the job if ``strict`` is set. Behavior is independent of the session's ANSI mode.
    """
    raw_col = F.col(text) if isinstance(text, str) else text
    parsed = F.when(
        _is_plain_number(raw_col, data_type), raw_col.try_cast(data_type)
    ).when(
        _is_numeral(raw_col, data_type), _normalize_numeral(raw_col).try_cast(data_type)
    )
    if strict:
        column_hint = f" (in {text})" if isinstance(text, str) else ""
        error_message = F.concat(
            F.lit(f"Not a readable {data_type.simpleString()}: "),
            raw_col,
            F.lit(column_hint),
        )
        return parsed.when(F.trim(raw_col) != "", F.raise_error(error_message))
    return parsed


def is_malformed(text: Column | str, data_type: DataType) -> Column:
    """Return whether the value is non-blank and cannot be parsed by `clean_number`. Never null."""
    is_blank = clean_text(text).isNull()
    return ~(
        _is_plain_number(text, data_type) | is_blank | _is_numeral(text, data_type)
    )


def _normalize_numeral(text: Column | str) -> Column:
    return F.replace(F.trim(text), F.lit(","))


def _is_plain_number(text: Column | str, data_type: DataType) -> Column:
    pattern = _PLAIN_INTEGER if isinstance(data_type, IntegerType) else _PLAIN_DECIMAL
    return F.rlike(text, F.lit(pattern))


def _is_numeral(text: Column | str, data_type: DataType) -> Column:
    normalized = _normalize_numeral(text)
    if isinstance(data_type, IntegerType):
        return normalized.rlike(_INTEGER) & normalized.try_cast(data_type).isNotNull()
    return normalized.rlike(_DECIMAL) & (
        F.abs(normalized.try_cast(data_type)) < float("inf")
    )
