"""End-to-end pipeline tests on a synthetic corpus that exercises all five stages."""

import pytest

import corpus_pipeline
from chargelens.llm import queries
from chargelens.storage.scratch import materialize
from tests.builders import write_parquet
from tests.llm import brute_force
from tests.llm.builders import load_reference_tokenizer, prose
from tests.test_lost_tasks import fail_first_task_attempt

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, toxic int"
SHARED_PASSAGE = prose(-999, 120)

CLEAN_DOCS = {doc_id: prose(doc_id, 300) for doc_id in range(150)}
TOXIC_DOCS = {
    doc_id: f"{prose(doc_id, 50)} dunderpate {prose(doc_id + 500, 50)}"
    for doc_id in range(150, 200)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: CLEAN_DOCS[1].upper()}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{prose(doc_id, 300)} {SHARED_PASSAGE}" for doc_id in (202, 203)
}
PII_DOCS = {204: f"{prose(204, 50)} jo@mail.example", 205: None}


def write_corpus(folder, texts: dict) -> str:
    rows = [
        (doc_id, text, "en", "made-up", text and len(text))
        for doc_id, text in texts.items()
    ]
    write_parquet(folder / "documents.parquet", rows, DOCUMENT_SCHEMA)
    write_parquet(
        folder / "labels.parquet",
        [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in texts],
        LABEL_SCHEMA,
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS | PII_DOCS,
    )


@pytest.fixture(scope="module")
def packed(spark, folder) -> dict[int, list[int]]:
    return brute_force.unpack_sequences(
        corpus_pipeline.run(spark, folder).collect(), 2048
    )[0]


def test_applies_every_stage_and_preserves_clean_documents(packed):
    decode = load_reference_tokenizer(queries.BYTE_TOKENIZER).decode
    texts = {doc_id: decode(token_ids[:-1]) for doc_id, token_ids in packed.items()}
    deduplicated_text = texts.pop(203)
    assert (
        deduplicated_text.startswith(prose(203, 300))
        and len(deduplicated_text.split()) < 320
    )
    assert texts == CLEAN_DOCS | {
        202: SHARED_PASSAGE_DOCS[202],
        204: f"{prose(204, 50)} [EMAIL]",
        205: "",
    }


def test_stages_preserve_schema_and_recover_from_task_failures(spark, folder, packed):
    df = input_df = queries.read_table(spark, folder)
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        assert df.where("n_chars != length(text)").isEmpty()
        df = materialize(stage(spark, fail_first_task_attempt(df), folder))
    assert brute_force.unpack_sequences(df.collect(), 2048)[0] == packed


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []
