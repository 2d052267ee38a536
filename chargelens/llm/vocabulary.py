"""Batched byte-level BPE tokenization that produces the same ids as the ``tokenizers`` library.

Texts are split into segments at guaranteed word boundaries, and each distinct segment is processed once
per batch. BPE merges are then vectorized over all distinct words, which is several times faster than
merging word by word.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from chargelens.llm.batches import (
    lengths_to_offsets,
    strings_to_buffers,
    strings_from_buffers,
)

MAX_WORD_BYTES = 64

# The characters that represent bytes 0 to 255 in byte-level vocabularies.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 256 + n for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}
# Default pre-tokenization pattern for byte-level tokenizers that don't define their own.
_BYTE_LEVEL_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches anything except already-composed Latin, Cyrillic, Chinese and punctuation whose character classes
# and lowercase forms are stable across Unicode versions. Matching segments fall back to the library.
_MAY_NEED_NORMALIZATION = (
    r"[^\t\n\r\x20-\x7E\xC0-\x{17F}\x{400}-\x{45F}\x{2010}-\x{2027}\x{4E00}-\x{9FA5}]"
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# This byte never occurs in valid UTF-8, so it distinguishes special tokens from words.
_SPECIAL_TOKEN_MARKER = b"\xff"
_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)


class Tokens(NamedTuple):
    """Token ``ids``, each paired with the index of its ``word``. Ids are in order within each word."""

    word: np.ndarray
    ids: np.ndarray


class Words(NamedTuple):
    """The ``distinct`` words of a batch. Each text is a list of segments (stretches), each a list of words."""

    distinct: pa.Array
    of_stretch: pa.LargeListArray
    stretches_of_text: pa.LargeListArray

    def counts(self) -> np.ndarray:
        segment_counts = np.bincount(
            self.stretches_of_text.values.to_numpy(), minlength=len(self.of_stretch)
        )
        weights = np.repeat(segment_counts, self.of_stretch.value_lengths().to_numpy())
        return np.bincount(
            self.of_stretch.values.to_numpy(), weights, len(self.distinct)
        ).astype(np.int64)


def load_vocabulary(name: str, folder: str | None = None) -> "Vocabulary":
    """Load the tokenizer from the JSON file ``name`` in a local ``folder`` (default: ``$TOKENIZER_DIR``).

    The tokenizer is serialized with the tasks, so executors don't need the file.
    """
    return Vocabulary(
        (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text("utf-8")
    )


class Vocabulary:
    """A byte-level BPE tokenizer without truncation, padding or post-processing. Rejects other tokenizer types."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        _check_supported(spec)
        model = spec["model"]
        token_to_id = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._definition, self._loaded = definition, None
        self._word = regex.compile(_get_word_pattern(spec))
        self._normalizers = {
            step["type"] for step in _get_stage_steps(spec["normalizer"], "normalizers")
        }
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        characters = [chr(_BYTE_TO_CHARACTER[byte]) for byte in range(256)]
        self._byte_ids = np.array([token_to_id[character] for character in characters])
        self._last_byte_ids = np.array(
            [token_to_id[character + suffix] for character in characters]
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        )
        self._merged_ids = np.array(
            [token_to_id[left + right] for left, right in merges], np.int64
        )

        self._decodes_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token
            for token, token_id in (token_to_id | self._special_ids).items()
        }
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        self._tokens = pa.array(
            [to_bytes(token) for token in tokens], pa.large_binary()
        )

    def encode(
        self, texts: pa.Array, lookup: Callable[[pa.Array], Tokens] | None = None
    ) -> pa.Array:
        """Encode each text as a list of ids. Texts must not be null. Words found by ``lookup`` skip BPE merging."""
        words = self.split(texts)
        is_pending = np.ones(len(words.distinct), bool)
        encoded_parts = []
        for encoder in filter(None, (self._special_tokens, lookup, self.merge)):
            pending_indices = np.flatnonzero(is_pending)
            tokens = encoder(words.distinct.take(pending_indices))
            encoded_parts.append(Tokens(pending_indices[tokens.word], tokens.ids))
            is_pending[encoded_parts[-1].word] = False
        ids_by_word = group_ids_by_word(joined(encoded_parts), len(words.distinct))
        return _gather_and_concat(
            words.stretches_of_text, _gather_and_concat(words.of_stretch, ids_by_word)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of ids into texts, including special tokens. Null and unknown ids are skipped.

        If the tokenizer file defines no decoder, tokens are joined with spaces.
        """
        values = ids.flatten().fill_null(-1).to_numpy()
        is_known = (values >= 0) & (values < len(self._tokens))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if not is_known.all():
            values = values[is_known]
            offsets = lengths_to_offsets(is_known)[offsets]
        tokens = pa.LargeListArray.from_arrays(offsets, self._tokens.take(values))
        content = pc.binary_join(
            tokens, pa.scalar(b"" if self._decodes_bytes else b" ", pa.large_binary())
        )
        if self._decodes_bytes:
            return pa.array(
                [
                    text_bytes.decode(errors="replace")
                    for text_bytes in content.to_pylist()
                ],
                pa.string(),
            )
        return content.cast(pa.string())

    def split(self, texts: pa.Array) -> Words:
        """Normalize texts and split them into words (as bytes) and special tokens. Texts must not be null."""
        data, offsets = strings_to_buffers(texts)
        boundaries = self._safe_bounds(data, offsets)
        segments = strings_from_buffers(data, boundaries).dictionary_encode()
        fallback_patterns = [
            _MAY_NEED_NORMALIZATION,
            *(rf"\Q{token}\E" for token in self._special_ids),
        ]
        if "Replace" in self._normalizers:
            fallback_patterns.append(r"[\t\n\r]|  ")
        fallback_mask = np.asarray(
            pc.match_substring_regex(segments.dictionary, "|".join(fallback_patterns))
        )

        normalize_case = str.lower if "Lowercase" in self._normalizers else str
        find_words = self._word.findall
        words, word_offsets = [], [0]
        for segment, needs_fallback in zip(
            np.asarray(segments.dictionary).tolist(), fallback_mask.tolist()
        ):
            words += (
                self._split_by_library(segment)
                if needs_fallback
                else find_words(normalize_case(segment))
            )
            word_offsets.append(len(words))
        encoded_words = pa.array(words, pa.large_binary()).dictionary_encode()
        return Words(
            encoded_words.dictionary,
            pa.LargeListArray.from_arrays(word_offsets, encoded_words.indices),
            pa.LargeListArray.from_arrays(
                np.searchsorted(boundaries, offsets), segments.indices
            ),
        )

    def merge(self, words: pa.Array) -> Tokens:
        """Apply byte-pair encoding: merge each word's leftmost lowest-ranked pair until no merge applies.

        Words with the same symbol count form a matrix. After a merge, they move to the next narrower matrix.
        """
        data, offsets = strings_to_buffers(words)
        lengths = np.diff(offsets)
        initial_ids = self._byte_ids[data]
        initial_ids[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]

        is_long = lengths > MAX_WORD_BYTES
        finished = [
            self._merge_long(word_index, words[word_index].as_py())
            for word_index in np.flatnonzero(is_long)
        ]
        max_width = lengths[~is_long].max(initial=1)
        rows = np.empty(0, np.int64)
        symbols = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            rows = np.concatenate([rows, new_rows])
            symbols = np.concatenate(
                [symbols, initial_ids[offsets[new_rows, None] + np.arange(width)]]
            )
            if width == 1:
                break
            pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
            # Pairs without a merge rule get rank -1, which sorts last when viewed as unsigned.
            ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            merge_pos = ranks.view(np.uintp).argmin(axis=1)
            best_rank = ranks[np.arange(len(rows)), merge_pos]
            can_merge = best_rank >= 0
            finished.append(
                Tokens(np.repeat(rows[~can_merge], width), symbols[~can_merge].ravel())
            )
            rows = rows[can_merge]
            symbols = symbols[can_merge]
            merge_pos = merge_pos[can_merge]
            symbols = np.where(
                np.arange(width - 1) < merge_pos[:, None],
                symbols[:, :-1],
                symbols[:, 1:],
            )
            symbols[np.arange(len(rows)), merge_pos] = self._merged_ids[
                best_rank[can_merge]
            ]
        return joined([*finished, Tokens(rows, symbols.ravel())])

    def _safe_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find context-independent word boundaries, located at the last whitespace before non-whitespace.

        A space may belong to the following word, whereas other whitespace also gets a boundary after it.
        """
        is_safe_start = np.arange(256) > ord(" ")
        is_safe_start[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self._special_ids),
            ]
        ] = False
        head = data[:-1]
        precedes_safe_start = is_safe_start[data[1:]]
        is_break = precedes_safe_start & (head >= ord("\t")) & (head <= ord("\r"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_break | precedes_safe_start & (head == ord(" "))
        is_boundary[1:-1] |= is_break
        # Ignore the lookahead at each text's last byte, since the next byte belongs to another text.
        is_boundary[np.maximum(offsets - 1, 0)] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _special_tokens(self, words: pa.Array) -> Tokens:
        prefixed_tokens = pa.array(
            [_SPECIAL_TOKEN_MARKER + token.encode() for token in self._special_ids],
            pa.large_binary(),
        )
        token_indices = pc.index_in(words, prefixed_tokens).fill_null(-1).to_numpy()
        word_indices = np.flatnonzero(token_indices >= 0)
        return Tokens(
            word_indices,
            np.array([*self._special_ids.values()], np.int64)[
                token_indices[word_indices]
            ],
        )

    def _split_by_library(self, segment: str) -> list[bytes]:
        tokenizer, words = self._library(), []
        special_pattern = "|".join(
            map(regex.escape, sorted(self._special_ids, key=len, reverse=True))
        )
        for part in (
            regex.split(f"({special_pattern})", segment)
            if special_pattern
            else [segment]
        ):
            if part in self._special_ids:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                normalized = (
                    tokenizer.normalizer.normalize_str(part)
                    if tokenizer.normalizer
                    else part
                )
                words += [
                    _token_to_bytes(word)
                    for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _merge_long(self, number: int, word: bytes) -> Tokens:
        """Encode a long word with the library's heap-based BPE, since the matrix approach takes one step per byte."""
        tokens = self._library().model.tokenize(
            word.decode("latin-1").translate(_BYTE_TO_CHARACTER)
        )
        return Tokens(
            np.full(len(tokens), number), np.array([token.id for token in tokens])
        )

    def _library(self) -> Tokenizer:
        self._loaded = self._loaded or Tokenizer.from_str(self._definition)
        return self._loaded

    def __getstate__(self) -> dict[str, Any]:
        return self.__dict__ | {"_loaded": None}


def joined(parts: list[Tokens]) -> Tokens:
    return Tokens(*map(np.concatenate, zip(*parts)))


def group_ids_by_word(tokens: Tokens, num_words: int) -> pa.LargeListArray:
    """Return a list of token ids for each of the ``num_words`` words."""
    ids = tokens.ids[np.argsort(tokens.word, kind="stable")].astype(np.int32)
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(tokens.word, minlength=num_words)), ids
    )


def _gather_and_concat(
    indices: pa.LargeListArray, lists: pa.LargeListArray
) -> pa.LargeListArray:
    """For each row of ``indices``, concatenate the ``lists`` at those positions."""
    gathered = lists.take(indices.values)
    return pa.LargeListArray.from_arrays(
        gathered.offsets.take(indices.offsets), gathered.values
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def _get_stage_steps(stage: dict[str, Any] | None, name: str) -> list[dict[str, Any]]:
    return stage.get(name, [stage]) if stage else []


def _get_word_pattern(spec: dict[str, Any]) -> str:
    match _get_stage_steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORD
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not any(
            regex.search(r"\s", word)
            for word in regex.findall(pattern, "a b\n1 .\n \t")
        ):
            return pattern
    raise ValueError(
        "The tokenizer must split at byte level, or by a pattern that drops white space."
    )


def _check_supported(spec: dict[str, Any]) -> None:
    model = spec["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError(
            f"The tokenizer must be BPE without any of {unsupported_options}."
        )
    if any(
        step not in _SUPPORTED_NORMALIZERS
        for step in _get_stage_steps(spec["normalizer"], "normalizers")
    ):
        raise ValueError(
            "The tokenizer may only compose characters, collapse white space and lower case."
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("The tokenizer's decoder must be byte-level or absent.")
    for token in spec["added_tokens"]:
        has_match_options = any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if has_match_options or not regex.fullmatch("[!-~]+", token["content"]):
            raise ValueError(
                f"The added token {token['content']!r} must be plain visible ASCII."
            )
