"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns. See the operators' docstrings for how nulls, empty text and
duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from chargelens.llm import pii, queries, simhash, substrings, toxicity
from chargelens.storage.scratch import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labeled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents left empty as a result."""
    return substrings.drop_repeated_passages(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data by its kind. Every document stays."""
    return pii.redact_pii(docs, pii.fit_pii_model(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its IDs and position in a sequence."""
    return queries.pack_training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each result in shared scratch until the next is written."""
    df = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        previous_df = df
        df = materialize(stage(spark, df, sf_dir), name)
        release(previous_df)
    return df
