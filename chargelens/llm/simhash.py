"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku et al., 2007).

Documents are linked if their fingerprints are within a small Hamming distance, and groups are the
connected components. Exact duplicates share a fingerprint, which is searched only once.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chargelens.llm.batches import apply_text_udf
from chargelens.llm.corpus import DOC_ID, ROW_KEY, TEXT, join_on_row_key, row_key
from chargelens.llm.hamming import find_hamming_components
from chargelens.operators.joins import lookup_join, lookup_join_aggregate
from chargelens.storage.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42


def fingerprint(
    text: Column | str = TEXT, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle is ``shingle_words`` words
    joined by spaces and is weighted by its frequency. Shorter text forms a single shingle, and null
    or blank text hashes to 0.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(np.frombuffer(b"".join(map(hash_text, contents)), np.int64))

    return apply_text_udf(hash_batch, "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Rows are linked by text only, even if they share an id. A group whose ids are all null has a
    null ``component_id``.
    """
    members = materialize(
        _group_near_duplicates(docs, [F.col(DOC_ID)], shingle_words, max_distance)
    )
    canonical_ids = members.groupBy("group").agg(
        F.min(DOC_ID).alias("leader"), F.count("*").alias("size")
    )
    return lookup_join_aggregate(
        members, canonical_ids.where(F.col("size") > 1).drop("size"), ["group"], "left"
    ).select(
        DOC_ID,
        F.col("code").alias("fingerprint"),
        F.coalesce("leader", DOC_ID).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties on id are broken by a content hash. Texts without words form one group.
    """
    canonical_keys, metrics = materialize_with_metrics(
        _group_near_duplicates(docs, row_key(), shingle_words, max_distance)
        .groupBy("group", *ROW_KEY)
        .agg((F.count("*") > 1).alias("is_repeated"))
        .groupBy("group")
        .agg(F.min(F.struct(*ROW_KEY, "is_repeated")).alias("first"))
        .select("first.*"),
        repeated=F.count_if("is_repeated"),
    )
    canonical_docs = join_on_row_key(docs, canonical_keys)
    if metrics["repeated"]:
        # Spark also applies this window limit before the shuffle, so each task emits at most one row per key.
        dedup_window = Window.partitionBy(*ROW_KEY).orderBy(
            F.xxhash64(F.col("doc").cast("string"))
        )
        canonical_docs = canonical_docs.withColumn(
            "copy", F.row_number().over(dedup_window)
        ).where(F.col("copy") == 1)
    return canonical_docs.select("doc.*")


def _group_near_duplicates(
    docs: DataFrame, keys: list[Column], shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``keys``, the fingerprint as ``code``, and its group's representative fingerprint as ``group``."""
    fingerprints = materialize(
        docs.select(*keys, fingerprint(TEXT, shingle_words).alias("code")),
        "fingerprints",
    )
    with_components = lookup_join(
        fingerprints,
        find_hamming_components(fingerprints, max_distance),
        ["code"],
        "left",
    )
    return with_components.withColumn("group", F.coalesce("component", "code")).drop(
        "component"
    )
