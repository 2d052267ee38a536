"""Byte-pair encoding (BPE) and decoding of a corpus, using a compiled lexicon of frequent words.

Token ids match the tokenizer's own library regardless of the lexicon's contents, because missing words
fall back to standard BPE merging. A lexicon can therefore be built once and reused for other corpora.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.llm.batches import slice_batches
from chargelens.llm.corpus import DOC_ID, TEXT, select_id_and_text, sanitized_text
from chargelens.llm.lexicon import Lexicon, compile_lexicon
from chargelens.llm.vocabulary import MAX_WORD_BYTES, Vocabulary, group_ids_by_word
from chargelens.storage import files
from chargelens.storage.scratch import materialize, new_scratch_path


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each pre-tokenized ``word`` in the corpus, as bytes, with its ``count``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = vocabulary.split(batch[TEXT])
            yield pa.record_batch(
                {"word": words.distinct.cast(pa.binary()), "count": words.counts()}
            )

    partial_counts_df = docs.select(sanitized_text().alias(TEXT)).mapInArrow(
        count_batches, "word binary, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = 100_000
) -> bytes:
    """Compile a finite-state transducer of the corpus's most frequent words that occur more than once.

    At most ``max_words`` are collected. Words with the same count are included or excluded together.
    """
    is_eligible = (F.col("count") > 1) & (F.length("word") <= MAX_WORD_BYTES)
    counts_df = materialize(count_words(docs, vocabulary).where(is_eligible), "words")
    histogram = (
        counts_df.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .take(max_words)
    )
    running_totals = accumulate(row["words"] for row in histogram)
    included_counts = [
        row["count"]
        for row, num_words in zip(histogram, running_totals)
        if num_words <= max_words
    ]
    if not included_counts:
        return compile_lexicon({})
    words = (
        counts_df.where(F.col("count") >= included_counts[-1])
        .select("word")
        .toArrow()["word"]
        .combine_chunks()
    )
    ids = group_ids_by_word(vocabulary.merge(words), len(words))
    return compile_lexicon(dict(zip(words.to_pylist(), ids.to_pylist())))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon: bytes, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicates. Null text yields no tokens.

    No special tokens are added, but any that appear literally in the text are encoded to their ids.
    ``with_decoded`` adds a ``decoded`` text column without a second round trip to Python.
    """
    spark = docs.sparkSession
    path = new_scratch_path(spark, "lexicon")
    files.create_bytes(spark, path, lexicon)
    # Spark distributes the file to every executor, including replacements for lost executors.
    spark.sparkContext.addFile(path)
    file_name = path.rpartition("/")[2]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = Lexicon(SparkFiles.get(file_name)).look_up
        for batch in slice_batches(batches):
            ids = vocabulary.encode(batch[TEXT], look_up)
            decoded = {"decoded": vocabulary.decode(ids)} if with_decoded else {}
            yield pa.record_batch(
                {
                    DOC_ID: batch[DOC_ID],
                    "ids": ids.cast(pa.list_(pa.int32())),
                    **decoded,
                }
            )

    output_schema = f"{DOC_ID} long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_batches, output_schema)


def decode(vocabulary: Vocabulary, ids: Column | str = "ids") -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string."""

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decode_ids(ids)
