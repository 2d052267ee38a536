"""Test every operator on nulls, empty and very long texts, duplicate rows, conflicting columns and empty input."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future
from itertools import product

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.frames import create_status_df
from chargelens.llm import (
    bpe,
    language,
    pii,
    quality,
    queries,
    search,
    secret_scan,
    simhash,
    substrings,
    toxicity,
)
from chargelens.llm.secret_samples import bootstrap_samples
from chargelens.llm.vocabulary import load_vocabulary
from chargelens.storage.scratch import materialize
from tests.llm.builders import CONFLICTING_COLUMNS, prose, with_conflicting_columns
from tests.overlapping import run_selected_cases

# The last text is intentionally invalid UTF-8.
ROWS = [
    (None, None, None),
    (None, b"no id", "en"),
    (1, b"", "en"),
    (2, b" \n\t", "de"),
    *[(3, f"of the {prose(3, 40)}".encode(), "en")] * 2,
    (4, prose(4, 60_000).encode(), "de"),
    (5, b"a" * 300_000, None),
    (6, b"broken \xff\xc3 jo@mail.example", "en"),
]
ALL_IDS = [row[0] for row in ROWS]


def train_toxicity_model(docs: DataFrame) -> toxicity.ToxicityModel:
    labels = with_conflicting_columns(docs.select("doc_id", F.lit(0).alias("toxic")))
    return toxicity.fit_toxicity_model(docs, labels)


def train_secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    return secret_scan.fit_secret_model(bootstrap_samples(docs, program_names=500))


def encoded(docs: DataFrame) -> DataFrame:
    vocabulary = load_vocabulary(queries.WORD_TOKENIZER)
    return bpe.encode(
        docs, vocabulary, bpe.build_lexicon(docs, vocabulary), with_decoded=True
    )


def nearest(docs: DataFrame) -> DataFrame:
    vectors = docs.withColumns(
        {"vec_id": F.col("doc_id"), "vector": F.array("n_chars"), "shard": F.lit("x")}
    )
    return search.top_k(vectors, vectors, 1).withColumnRenamed("query_id", "doc_id")


# Maps each name to (operator, expected output doc ids).
REPORTING_OPERATORS = {
    "find_pii": (lambda docs: pii.find_pii(docs, pii.fit_pii_model(docs)), ALL_IDS),
    "score_toxicity": (
        lambda docs: toxicity.score_toxicity(docs, train_toxicity_model(docs)),
        ALL_IDS,
    ),
    "identify_languages": (
        lambda docs: language.identify_languages(
            docs, language.fit_language_model(docs, steps=5)
        ),
        ALL_IDS,
    ),
    "near_duplicate_groups": (simhash.near_duplicate_groups, ALL_IDS),
    "assess_quality": (quality.assess_quality, ALL_IDS),
    "deduplicate_passages": (substrings.deduplicate_passages, ALL_IDS),
    "top_k": (nearest, range(1, 7)),
    "find_secrets": (
        lambda docs: secret_scan.find_secrets(docs, train_secret_model(docs)),
        ALL_IDS,
    ),
    "encode": (encoded, ALL_IDS),
    "pack": (
        lambda docs: queries.pack_training_sequences(docs).where("start = 0"),
        ALL_IDS,
    ),
}
COLUMN_PRESERVING_OPERATORS = {
    "redact_pii": (lambda docs: pii.redact_pii(docs, pii.fit_pii_model(docs)), ALL_IDS),
    "drop_toxic": (
        lambda docs: toxicity.drop_toxic(docs, train_toxicity_model(docs)),
        ALL_IDS,
    ),
    "drop_near_duplicates": (simhash.drop_near_duplicates, [None, 1, 3, 4, 5, 6]),
    "drop_low_quality": (quality.drop_low_quality, [3, 3]),
    "drop_repeated_passages": (substrings.drop_repeated_passages, ALL_IDS),
    "redact_secrets": (
        lambda docs: secret_scan.redact_secrets(docs, train_secret_model(docs)),
        ALL_IDS,
    ),
}
OPERATORS = REPORTING_OPERATORS | COLUMN_PRESERVING_OPERATORS


def make_edge_case_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    binary_df = create_status_df(spark, rows, "doc_id long, text binary, lang string")
    text_df = binary_df.withColumn("text", F.col("text").cast("string"))
    return materialize(
        with_conflicting_columns(
            text_df.withColumn("n_chars", F.length("text").cast("long"))
        )
    )


@pytest.fixture(scope="module")
def runs(request, spark) -> Iterator[dict[tuple, Future]]:
    input_dfs = {
        "odd": make_edge_case_documents(spark, ROWS),
        "empty": make_edge_case_documents(spark, []),
    }

    def run_case(case: tuple[str, str]) -> None:
        operator_name, input_name = case
        operator, expected_ids = OPERATORS[operator_name]
        result = materialize(operator(input_dfs[input_name]))
        rows = result.collect()
        assert Counter(row.doc_id for row in rows) == Counter(
            expected_ids if input_name == "odd" else []
        )
        if operator_name in COLUMN_PRESERVING_OPERATORS:
            assert result.dtypes == input_dfs[input_name].dtypes
            assert all(
                row[column] == column for row in rows for column in CONFLICTING_COLUMNS
            )
            assert result.where("NOT n_chars <=> length(text)").isEmpty()

    yield from run_selected_cases(request, run_case)


@pytest.mark.parametrize(
    "case", list(product(OPERATORS, ["odd", "empty"])), ids=" ".join
)
def test_operator_handles_edge_cases(runs, case):
    runs[case].result()
