"""Detection and replacement of legacy warehouse column names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps legacy column names to their current names.
CURRENT_NAMES = {
    "Rndrng_Npi": "Rndrg_Npi",
    "Rndrng_Prvdr_Last_Org_Name": "Rndrg_Prvdr_Last_Org_Name",
    "Rndrng_Prvdr_First_Name": "Rndrg_Prvdr_First_Name",
    "Rndrng_Prvdr_Crdntl": "Rndrg_Prvdr_Crdntl",
    "Rndrng_Prvdr_Crdntls": "Rndrg_Prvdr_Crdntl",
    "Rndrng_Prvdr_Type": "Rndrg_Prvdr_Type",
    "Rndrng_Prvdr_Zip5": "Rndrg_Prvdr_Zip5",
    "Rndrng_Prvdr_State_Abrvtn": "Rndrg_Prvdr_State_Abrvtn",
}

# Java regex lookbehind only steps by whole code points if the pattern contains a literal above U+FFFF.
# U+10000 is already a letter, so including it does not change the character class.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"


def words(text: Column | str) -> Column:
    """Extract the distinct words (runs of Unicode letters, digits and underscores) from ``text``."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}++"), 0)
    )


def legacy_mentions(text: Column | str, names: Iterable[str] = CURRENT_NAMES) -> Column:
    """Extract all case-sensitive, whole-word matches of ``names`` in order. Null yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_whole_word_pattern(names)), 0
    )


def replace_legacy_names(text: Column) -> Column:
    """Replace each legacy name in ``text`` with its current name, leaving the rest unchanged."""
    result = text
    for legacy, current in CURRENT_NAMES.items():
        result = F.regexp_replace(result, _whole_word_pattern([legacy]), current)
    return F.when(text.rlike("|".join(CURRENT_NAMES)), result).otherwise(text)


def _whole_word_pattern(names: Iterable[str]) -> str:
    alternation = "|".join(re.escape(name) for name in names)
    return f"(?<!{_WORD_CHARACTER})(?:{alternation})(?!{_WORD_CHARACTER})"
