"""Tests for token encoding, decoding and sequence packing, using the tokenizers library as a reference."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargelens.frames import create_status_df
from chargelens.llm import bpe, packing
from chargelens.llm.lexicon import Lexicon, compile_lexicon
from chargelens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from chargelens.llm.vocabulary import Vocabulary, group_ids_by_word, load_vocabulary
from tests.llm import brute_force
from tests.llm.builders import documents, load_reference_tokenizer, prose

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　​﻿\x00aAßİΣςſÿŸ×é́'.<19²中Ж“𝐀😀",
    *(
        "  ",
        " the",
        "'s",
        "'LL",
        "\n\n",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "ab" * 40,
    ),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizers(request):
    return load_vocabulary(request.param), load_reference_tokenizer(request.param)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, max_size=6))
def test_batch_encode_and_decode_match_reference_tokenizer(tokenizers, texts):
    vocabulary, reference = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == [
        reference.decode(token_ids, False) for token_ids in expected
    ]


def test_lexicon_lookup_is_exact_and_suffixes_are_shared(tmp_path):
    def make_lexicon(entries: dict) -> Lexicon:
        (tmp_path / str(len(entries))).write_bytes(compile_lexicon(entries))
        return Lexicon(str(tmp_path / str(len(entries))))

    rng = random.Random(0)
    words = sorted(
        {bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 6))) for _ in range(2000)}
    )
    for entries in (
        {},
        {word: rng.choices(range(3), k=rng.randint(1, 4)) for word in words[::2]},
    ):
        actual = group_ids_by_word(
            make_lexicon(entries).look_up(pa.array(words)), len(words)
        )
        assert actual.to_pylist() == [entries.get(word, []) for word in words]

    # Three arcs for the distinct first letters, six for the shared suffix 'alking' and one terminal arc.
    assert (
        len(
            make_lexicon(
                {b"walking": [1, 9], b"talking": [2, 9], b"balking": [3, 4, 9]}
            ).keys
        )
        == 3 + 6 + 1
    )


def test_frequent_words_use_lexicon_and_others_fall_back_to_bpe(spark, tokenizers):
    vocabulary, reference = tokenizers
    docs_df = documents(
        spark, ["zebra", "zebra", "zebra", "okapi", "okapi", "quagga", None]
    )
    zebra, okapi, quagga = (
        reference.encode(word).ids for word in ("zebra", "okapi", "quagga")
    )
    assert bpe.build_lexicon(docs_df, vocabulary) == compile_lexicon(
        {b"zebra": zebra, b"okapi": okapi}
    )
    assert bpe.build_lexicon(docs_df, vocabulary, max_words=1) == compile_lexicon(
        {b"zebra": zebra}
    )
    encoded = sorted(
        bpe.encode(docs_df, vocabulary, compile_lexicon({b"zebra": [7]})).collect()
    )
    assert [row.ids for row in encoded] == [[7]] * 3 + [okapi] * 2 + [quagga, []]


def test_byte_level_encoding_round_trips(spark):
    vocabulary = load_vocabulary(BYTE_TOKENIZER)
    texts = ["".join(EDGE_CASE_FRAGMENTS), prose(0, 50), ""]
    encoded_df = bpe.encode(documents(spark, texts), vocabulary, compile_lexicon({}))
    assert sorted(
        encoded_df.select("doc_id", bpe.decode(vocabulary)).collect()
    ) == list(enumerate(texts))
    invalid_ids_df = create_status_df(
        spark, [([64, None, -1, 10**6, 65],), (None,)], "ids array<int>"
    )
    assert sorted(invalid_ids_df.select(bpe.decode(vocabulary)).collect()) == [
        ("",),
        ("ab",),
    ]


@pytest.mark.parametrize(
    "change",
    [{"normalizer": {"type": "NFKD"}}, {"pre_tokenizer": {"type": "Whitespace"}}],
)
def test_unsupported_tokenizer_config_is_rejected(change):
    with pytest.raises(ValueError, match="tokenizer"):
        Vocabulary(
            json.dumps(
                json.loads(load_reference_tokenizer(BYTE_TOKENIZER).to_str()) | change
            )
        )


@pytest.mark.parametrize("capacity", [1, 100, 2048])
def test_packing_round_trips_across_partitions(spark, capacity):
    texts = [
        None,
        "",
        prose(0, 3000),
        *(prose(seed, seed % 90) for seed in range(1, 100)),
    ]
    docs_df = documents(spark, texts).repartition(3)
    pieces_df = packing.pack(docs_df, load_vocabulary(BYTE_TOKENIZER), 1, capacity)
    unpacked, _ = brute_force.unpack_sequences(
        pieces_df.coalesce(1).collect(), capacity
    )
    encode = load_reference_tokenizer(BYTE_TOKENIZER).encode
    assert unpacked == {
        doc_id: [*encode(text or "").ids, 1] for doc_id, text in enumerate(texts)
    }


def test_harmonic_packing_fills_sequences_by_size_class():
    sizes = random.Random(0).choices(range(1, 3000), k=20_000)
    lengths = [
        length
        for size in sizes
        for length in packing.compute_piece_lengths(size, 2048, 0.03)
    ]
    sequences = list(
        packing.pack_harmonic_bins(
            (packing.Piece(0, 0, 0, length, b"") for length in lengths), 2048
        )
    )
    mixed = [
        pieces
        for pieces in sequences
        if {2048 // piece.length for piece in pieces} != {len(pieces)}
    ]
    assert len(mixed) < 90
    assert sum(lengths) / (2048 * len(sequences)) > 0.98 and len(lengths) < 3 * 20_000


def test_slack_trades_padding_for_fewer_splits():
    assert list(packing.compute_piece_lengths(3548, 2048, 1)) == [2048, 1500]
    assert list(packing.compute_piece_lengths(3548, 2048, 0.03)) == [2048, 1024, 476]
