"""Document schema conventions and helpers shared by all operators.

A document is a row with a ``doc_id`` and a ``text``. Both are nullable, and duplicate rows are allowed.
Reporting operators read only those two columns. Operators that filter or transform documents pass all
other columns through unchanged, so input column names cannot collide with an operator's internal ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.operators.joins import SkewProfile, lookup_join

DOC_ID = "doc_id"
TEXT = "text"
N_CHARS = "n_chars"
ROW_KEY = ("id_key", "text_key")

_MAX_DOC_ID = 2**63 - 1


def sanitized_text(text: Column | str = TEXT) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col(DOC_ID).cast("long"), sanitized_text().alias(TEXT))


def row_key() -> list[Column]:
    """Build the `ROW_KEY` columns, which sort by id (nulls last) and distinguish texts that share an id."""
    doc_id = F.col(DOC_ID).cast("long")
    key_exprs = F.coalesce(doc_id, F.lit(_MAX_DOC_ID)), F.xxhash64(doc_id, TEXT)
    return [expr.alias(name) for expr, name in zip(key_exprs, ROW_KEY)]


def join_on_row_key(
    docs: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents, each wrapped in a ``doc`` struct, to a materialized table with a unique `ROW_KEY`."""
    keyed_df = docs.select(*row_key(), F.struct("*").alias("doc"))
    # If no id is a hot key then no row key is either, which avoids scanning the texts just to detect skew.
    id_profile = SkewProfile(keyed_df, ROW_KEY[:1])
    _, hot_ids = id_profile.for_join(ROW_KEY)
    return lookup_join(
        keyed_df, lookup_df, ROW_KEY, how, id_profile if hot_ids is None else None
    )


def update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists. Rows with null text keep their current value."""
    if N_CHARS not in docs.columns:
        return docs
    return docs.withColumn(
        N_CHARS, F.coalesce(F.length(TEXT).cast(docs.schema[N_CHARS].dataType), N_CHARS)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null for a null id."""
    return F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % num_folds == fold
