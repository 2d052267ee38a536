"""Predefined corpus jobs. Each applies one operator, with its production settings, to a whole table.

Jobs take a SparkSession and the directory of the ``documents``, ``labels`` and ``embeddings`` Parquet tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.llm import (
    bpe,
    language,
    packing,
    pii,
    pii_labelers,
    quality,
    search,
    secret_scan,
    simhash,
    substrings,
    toxicity,
)
from chargelens.llm.batches import use_small_batches
from chargelens.llm.corpus import DOC_ID, in_fold
from chargelens.llm.secret_samples import bootstrap_samples
from chargelens.llm.spans import summarize_spans
from chargelens.llm.vocabulary import load_vocabulary
from chargelens.storage.files import read_parquet

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

# The fold each classifier holds out from training for evaluation, as (fold index, number of folds).
_TOXICITY_HOLDOUT_FOLD = (1, 3)
_LANGUAGE_HOLDOUT_FOLD = (0, 5)


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    """Read a table from ``sf_dir``. Every job calls this first, so it also sets small batches for large rows."""
    use_small_batches(spark)
    return read_parquet(spark, f"{sf_dir}/{name}.parquet")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data, with a count and a digest of what the fixed rules find."""
    docs = read_table(spark, sf_dir)
    return summarize_spans(
        pii.find_pii(docs, pii.fit_pii_model(docs)), pii_labelers.BASE_KINDS
    )


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out one third."""
    train_labels = read_table(spark, sf_dir, "labels").where(
        ~in_fold(*_TOXICITY_HOLDOUT_FOLD)
    )
    return toxicity.fit_toxicity_model(read_table(spark, sf_dir), train_labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label (1 to reject) and holdout flag."""
    return toxicity.score_toxicity(
        read_table(spark, sf_dir), train_toxicity_model(spark, sf_dir)
    ).select(
        DOC_ID,
        in_fold(*_TOXICITY_HOLDOUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.REJECTION_THRESHOLD).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a neural network, holding out one fifth from training."""
    docs = read_table(spark, sf_dir)
    is_held_out = in_fold(*_LANGUAGE_HOLDOUT_FOLD)
    return language.identify_languages(
        docs, language.fit_language_model(docs.where(~is_held_out))
    ).select(
        DOC_ID,
        is_held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text counts, whether it is too short or repetitive, and whether it is kept."""
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    )
    return quality.assess_quality(read_table(spark, sf_dir)).select(
        DOC_ID,
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        F.array_join("failed", ",").alias("failed_rules"),
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report the amount removed per document."""
    return substrings.deduplicate_passages(read_table(spark, sf_dir))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by inner product, quantized at scale 256."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", search.quantize("embedding", 256).alias("vector")
    )
    return search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, with a count and digest of the rule-based matches."""
    docs = read_table(spark, sf_dir)
    model = secret_scan.fit_secret_model(bootstrap_samples(docs))
    return summarize_spans(
        secret_scan.find_secrets(docs, model), secret_scan.BASE_KINDS
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, sf_dir)
    vocabulary = load_vocabulary(WORD_TOKENIZER)
    return bpe.encode(
        docs, vocabulary, bpe.build_lexicon(docs, vocabulary), with_decoded=True
    ).select(
        DOC_ID,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token ids."""
    return pack_training_sequences(read_table(spark, sf_dir)).drop("ids")


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of 2048 byte-level tokens, returning each chunk's ids and their CRC-32."""
    chunks = packing.pack(
        docs, load_vocabulary(BYTE_TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        DOC_ID,
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
