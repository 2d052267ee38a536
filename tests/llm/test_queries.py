"""Validate the corpus jobs on the sample tables using reference SQL, brute force, round trips and held-out labels."""

import struct
import zlib
from hashlib import sha256
from statistics import mean

import pyarrow.parquet as pq
import pytest

from chargelens.llm import queries, queries_sql
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.builders import load_reference_tokenizer, get_physical_plan


@pytest.fixture(scope="module")
def docs(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def labels(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def collect_one_row_per_doc(df, docs) -> list:
    rows = df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    return rows


def assert_no_shuffle_or_udf(df) -> None:
    assert not any(
        node in get_physical_plan(df)
        for node in ("Exchange", "Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    "job, rules",
    [
        (queries.personal_data, brute_force.PII_RULES),
        (queries.secret_findings, brute_force.SECRET_RULES),
    ],
    ids=["personal data", "secrets"],
)
def test_base_spans_match_reference_and_clean_documents_have_no_spans(
    spark, data_dir, docs, job, rules
):
    result = job(spark, data_dir)
    assert_no_shuffle_or_udf(result)
    count_dtypes = [(f"n_{kind}", "bigint") for kind in rules]
    assert result.dtypes == [
        ("doc_id", "bigint"),
        *count_dtypes,
        ("base_sha256", "string"),
        ("spans", "string"),
    ]
    for row in collect_one_row_per_doc(result, docs):
        expected_spans = brute_force.find_rule_spans(docs[row.doc_id]["text"], rules)
        assert row[1:-2] == tuple(
            sum(span[0] == kind for span in expected_spans) for kind in rules
        )
        assert row.base_sha256 == digest(brute_force.format_spans(expected_spans))
        assert set(brute_force.format_spans(expected_spans).split(",")) <= set(
            row.spans.split(",")
        )
        assert expected_spans or not row.spans


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_dir, docs, labels
):
    rows = collect_one_row_per_doc(queries.toxicity_scores(spark, data_dir), docs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    fpr, recall = (
        mean(row.predicted for row in eval_rows if labels[row.doc_id]["toxic"] == n)
        for n in (0, 1)
    )
    assert fpr <= 0.02 and recall >= 0.7


def test_language_accuracy_on_held_out_documents(spark, data_dir, docs):
    rows = collect_one_row_per_doc(queries.language_predictions(spark, data_dir), docs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    eval_rows = [
        row
        for row in rows
        if row.held_out and docs[row.doc_id]["text"] and docs[row.doc_id]["lang"]
    ]
    assert mean(row.lang_pred == docs[row.doc_id]["lang"] for row in eval_rows) >= 0.97


def test_fingerprints_and_components_match_brute_force(spark, data_dir, docs):
    hashes = {
        doc_id: brute_force.fingerprint(doc["text"]) for doc_id, doc in docs.items()
    }
    group_by_hash = {
        value: group
        for group in brute_force.hamming_groups(hashes.values(), 4)
        for value in group
    }
    min_id_by_group = {
        group_by_hash[hashes[doc_id]]: doc_id for doc_id in sorted(docs, reverse=True)
    }
    assert len(min_id_by_group) < len(set(hashes.values()))
    for doc_id, *actual in collect_one_row_per_doc(
        queries.simhash_components(spark, data_dir), docs
    ):
        assert actual == [
            f"{hashes[doc_id]:016x}",
            min_id_by_group[group_by_hash[hashes[doc_id]]],
        ]


def test_quality_counts_match_sql_and_verdicts_match_labels(spark, data_dir, labels):
    result = queries.quality_verdicts(spark, data_dir)
    assert_no_shuffle_or_udf(result)
    assert_matches_sql(
        result.drop("kept", "failed_rules"), queries_sql.TEXT_COUNTS, data_dir
    )
    eval_rows = [
        row for row in result.collect() if row.n_words >= 20 and row.doc_id in labels
    ]
    fpr, recall = (
        mean(row.kept for row in eval_rows if labels[row.doc_id]["quality"] == n)
        for n in (0, 1)
    )
    assert fpr <= 0.02 and recall >= 0.99


def test_deduplicates_long_passages_and_preserves_unique_documents(
    spark, data_dir, docs
):
    def hash_ngrams(text: str | None, size: int) -> list[int]:
        words = (text or "").split()
        return [
            hash(tuple(words[start : start + size]))
            for start in range(len(words) - size + 1)
        ]

    seen_in_input, seen_in_output = set(), set()
    for row in sorted(
        collect_one_row_per_doc(queries.deduplicated_passages(spark, data_dir), docs)
    ):
        text = docs[row.doc_id]["text"]
        assert (
            len(text or "") - len(row.text or "")
            == row.removed_chars
            <= row.repeated_chars
        )
        short_ngrams = hash_ngrams(text, 25)
        if seen_in_input.isdisjoint(short_ngrams):
            assert row.text == text
        seen_in_input.update(short_ngrams)
        retained_ngrams = set(hash_ngrams(row.text, 51)) & set(hash_ngrams(text, 51))
        assert seen_in_output.isdisjoint(retained_ngrams)
        seen_in_output |= retained_ngrams


def test_nearest_vectors_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), queries_sql.NEAREST_VECTORS, data_dir
    )


def test_token_ids_and_decoded_texts_match_reference_tokenizer(spark, data_dir, docs):
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    for doc_id, *actual in collect_one_row_per_doc(
        queries.token_round_trips(spark, data_dir), docs
    ):
        token_ids = tokenizer.encode(
            docs[doc_id]["text"] or "", add_special_tokens=False
        ).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        assert actual == [
            len(token_ids),
            digest(" ".join(map(str, token_ids))),
            digest(decoded),
        ]


def test_packed_sequences_contain_every_token_once_with_low_padding(
    spark, data_dir, docs
):
    segments = queries.pack_training_sequences(
        queries.read_table(spark, data_dir)
    ).collect()
    unpacked, padding_ratio = brute_force.unpack_sequences(segments, 2048)
    encode = load_reference_tokenizer(queries.BYTE_TOKENIZER).encode
    assert unpacked == {
        doc_id: [*encode(doc["text"] or "").ids, 1] for doc_id, doc in docs.items()
    }
    assert padding_ratio < 0.02
    manifest_rows = queries.packed_sequences(spark, data_dir).collect()
    assert sorted(map(tuple, manifest_rows)) == sorted(
        segment[:-1] for segment in segments
    )
    for segment in manifest_rows:
        token_ids = unpacked[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(
            struct.pack(f"<{len(token_ids)}I", *token_ids)
        )
