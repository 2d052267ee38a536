"""Formatting of names, amounts and ratios for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargelens.functions.numbers import round_half_away

NOT_AVAILABLE = "N/A"

# Latin-1 replacements for typographic dashes and quotes.
_LATIN1_REPLACEMENTS = {"–": "-", "—": "-", "’": "'", "“": '"', "”": '"'}
_NON_LATIN1 = r"[^\x00-\xFF]"


def to_latin1(text: Column | str) -> Column:
    """Convert text for Latin-1-only fonts. Unsupported code points with no replacement become '?'."""
    return F.regexp_replace(_apply_latin1_replacements(text), _NON_LATIN1, "?")


def count_unencodable_chars(text: Column | str) -> Column:
    """Count the code points that `to_latin1` replaces with '?'. Returns 0 for null."""
    return F.coalesce(
        F.regexp_count(_apply_latin1_replacements(text), F.lit(_NON_LATIN1)), F.lit(0)
    )


def format_full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join first and last name with a space, skipping nulls. Returns null if both are null."""
    return F.when(
        F.coalesce(first_name, last_name).isNotNull(),
        F.concat_ws(" ", first_name, last_name),
    )


def format_dollars(amount: Column | str) -> Column:
    """Format an amount as dollars, e.g. '$1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_ratio(ratio: Column) -> Column:
    """Format a ratio as a multiplier, e.g. '1234.50x'."""
    formatted = F.replace(F.format_number(round_half_away(ratio, 2), 2), F.lit(","))
    return F.concat(formatted, F.lit("x"))


def shown(value: Column) -> Column:
    """Cast a value to string for display, using 'N/A' for null."""
    return F.coalesce(value.cast("string"), F.lit(NOT_AVAILABLE))


def _apply_latin1_replacements(text: Column | str) -> Column:
    return F.translate(
        text, "".join(_LATIN1_REPLACEMENTS), "".join(_LATIN1_REPLACEMENTS.values())
    )
