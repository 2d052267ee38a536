import random

import numpy as np
import pyarrow as pa
import pytest

from chargelens.llm import chunking
from chargelens.llm.batches import strings_to_buffers
from chargelens.llm.substrings import (
    MIN_WORDS,
    deduplicate_passages,
    drop_repeated_passages,
)
from tests.llm.builders import documents, prose

# Each generator returns a synthetic 51-word passage.
PASSAGE_GENERATORS = {
    "prose": lambda rng: prose(rng.getrandbits(32), 51),
    "digits": lambda rng: " ".join(rng.choices("0123456789", k=51)),
    "bits": lambda rng: " ".join(rng.choices("01", k=51)),
    "one_word": lambda rng: " ".join([prose(rng.getrandbits(32), 1)] * 51),
    "two_words": lambda rng: " ".join(
        (prose(rng.getrandbits(32), 2).split() * 26)[:51]
    ),
    "ideographs": lambda rng: "".join(
        map(chr, rng.choices(range(0x4E00, 0x4F00), k=51))
    ),
}


def get_chunk_boundaries(*texts: str) -> list[list[int]]:
    data, offsets = strings_to_buffers(pa.array(texts))
    boundaries = chunking.find_chunk_boundaries(data, offsets)
    return [
        (boundaries.place[boundaries.text == i] - offsets[i]).tolist()
        for i in range(len(texts))
    ]


def compute_runs(*texts: str) -> chunking.ChunkRuns:
    return chunking.hash_chunk_runs(*strings_to_buffers(pa.array(texts)), MIN_WORDS)


def get_middle_words(passage: str) -> str:
    words = passage.split()
    return " ".join(words[len(words) // 2 - 4 : len(words) // 2 + 4])


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.random.default_rng(0).integers(256, size=100, dtype=np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(chunking.GEAR[byte])) % 2**16
        expected.append(rolling_hash)
    assert chunking.compute_gear_hashes(data).tolist() == expected


def test_chunk_boundaries_depend_only_on_local_context():
    text = prose(0, 400)
    (standalone,), (*_, batched, _) = get_chunk_boundaries(text), get_chunk_boundaries(
        "x", "", prose(1, 9), text, prose(2, 9)
    )
    assert batched == standalone and 60 < len(standalone) < 100
    (shifted,) = get_chunk_boundaries(f"{text[:1000]}new words {text[1000:]}")
    distant_boundaries = [offset for offset in standalone if abs(offset - 1000) > 60]
    assert {offset + 10 * (offset > 1000) for offset in distant_boundaries} <= set(
        shifted
    )


@pytest.mark.parametrize("kind", PASSAGE_GENERATORS)
def test_texts_sharing_over_fifty_words_share_a_run_digest(kind):
    rng = random.Random(kind)
    for seed in range(1000):
        passage = PASSAGE_GENERATORS[kind](rng)
        runs = compute_runs(
            *(
                f"{prose(n, n % 12)} {passage} {prose(n + 9000, n % 7)}"
                for n in (seed, seed + 1)
            )
        )
        assert set(runs.digest[runs.text == 0]) & set(runs.digest[runs.text == 1])


@pytest.mark.parametrize("kind", PASSAGE_GENERATORS)
def test_chunk_size_is_bounded_and_runs_cover_entire_text(kind):
    rng = random.Random(kind)
    text = " ".join(PASSAGE_GENERATORS[kind](rng) for _ in range(50))
    text_bytes, (boundaries,), runs = (
        text.encode(),
        get_chunk_boundaries(text),
        compute_runs(text),
    )
    chunks = [
        text_bytes[start:end].decode() for start, end in zip(boundaries, boundaries[1:])
    ]
    assert max(len(chunk.split()) for chunk in chunks) <= chunking.MAX_CHUNK_WORDS
    assert (runs.start[0], runs.end[-1]) == (0, len(text_bytes)) and (
        runs.start[1:] <= runs.end[:-1]
    ).all()


def test_periodic_text_produces_few_runs_and_is_removed_as_one_passage(spark):
    assert len(compute_runs("la " * 100_000).text) < 10_000
    texts = [
        f"{prose(seed, 30)} {'tra la ' * 50_000}{prose(seed + 2, 30)}"
        for seed in (0, 1)
    ]
    first, later = sorted(deduplicate_passages(documents(spark, texts)).collect())
    assert first.text == texts[0]
    assert later.removed_passages == 1 and later.text.count("tra la") < 12
    assert later.text.startswith(prose(1, 30)) and later.text.endswith(prose(3, 30))


@pytest.mark.parametrize("partitions", [1, 7])
def test_keeps_only_first_occurrence_of_passages_over_fifty_words(spark, partitions):
    passages = [prose(-1000 - i, 51, "abcdefghijklmnöß𝐀") for i in range(200)]
    texts = [
        f"{prose(2 * n, n % 40)} {passages[n % 200]}\n{prose(2 * n + 1, n % 30)}"
        for n in range(600)
    ]
    rows = sorted(
        deduplicate_passages(documents(spark, texts).repartition(partitions)).collect()
    )
    assert [row.text for row in rows[:200]] == texts[:200]
    assert all(row.repeated_chars for row in rows)
    for row in rows[200:]:
        assert (
            get_middle_words(passages[row.doc_id % 200]) not in row.text
            and row.removed_passages == 1
        )
        assert row.text.startswith(prose(2 * row.doc_id, row.doc_id % 40))
        assert row.text.endswith(prose(2 * row.doc_id + 1, row.doc_id % 30))


def test_short_duplicate_phrases_are_kept_even_when_adjacent(spark):
    phrases = [prose(seed, 8) for seed in range(200)]
    texts = [" ".join(random.Random(seed).sample(phrases, 30)) for seed in range(40)]
    assert (
        deduplicate_passages(documents(spark, texts))
        .where("repeated_chars > 0")
        .count()
        == 0
    )


def test_handles_duplicate_texts_duplicate_rows_and_null_ids(spark, nothing_is_small):
    text, unique_text = prose(1, 200), prose(2, 200)
    ideographs = prose(4, 100, "".join(map(chr, range(0x4E00, 0x4F00)))).replace(
        " ", ""
    )
    texts = [
        text,
        text,
        text.replace(" ", "\n"),
        text,
        unique_text,
        ideographs,
        ideographs,
    ]
    docs = documents(spark, texts, [1, 1, 2, None, None, 4, 5]).repartition(8)
    actual = drop_repeated_passages(docs).orderBy("doc_id").collect()
    assert actual == [(None, unique_text), (1, text), (1, text), (4, ideographs)]


@pytest.mark.parametrize("partitions", [1, 3])
def test_repeats_are_kept_in_first_document_and_all_removed_from_later_ones(
    spark, partitions
):
    shared, unshared = prose(0, 80), prose(1, 80)
    texts = [
        f"{unshared} and {unshared}",
        f"{shared} and {shared}",
        f"{shared} {prose(2, 40)} {shared}",
    ]
    unique, first, later = sorted(
        deduplicate_passages(documents(spark, texts).coalesce(partitions)).collect()
    )
    assert (unique.text, unique.repeated_chars, first.text) == (texts[0], 0, texts[1])
    assert first.repeated_chars > 1.5 * len(shared)
    assert (
        later.removed_passages == 2
        and get_middle_words(shared) not in later.text
        and prose(2, 40) in later.text
    )
