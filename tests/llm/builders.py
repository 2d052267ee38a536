"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import string
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chargelens.frames import create_status_df

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """
    doc code group score spans runs edit report found features ids partition copy label weight count size
    id_key text_key is_repeated _slot _salt _ways a.b
""".split()


def prose(seed: int, num_words: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], ids: Sequence | None = None
) -> DataFrame:
    return create_status_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return rows.select(
        "*", *extra_columns, F.create_map(F.lit("key"), F.lit(1)).alias("mapping")
    )


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
