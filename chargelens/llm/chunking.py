"""Content-defined chunking with a gear rolling hash (Xia et al., 2016).

Each nine-word sliding window selects a boundary before the word whose preceding bytes have the highest hash
(winnowing; Schleimer et al., 2003). An insertion therefore only affects nearby boundaries, and no boundary
splits a word or a character. Chunks average five words and never exceed nine.
"""

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest, xxh32_intdigest

MAX_CHUNK_WORDS = 9
GEAR_WINDOW = 16
GEAR = np.array(
    [xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)

_SPACE = ord(" ")
_WHITE_SPACE_TO_SPACE = np.array(
    [_SPACE if 9 <= byte <= 13 else byte for byte in range(256)], np.uint8
)
# UTF-8 lead byte range for Chinese and Japanese characters, each of which counts as a word.
_IDEOGRAPH_LEAD_BYTES = (0xE3, 0xE9)


class ChunkBoundaries(NamedTuple):
    """Chunk starts and text ends, as parallel arrays.

    ``text`` is the text index, ``place`` the byte offset in the whole buffer and ``words`` the number of
    preceding words. ``last_window`` is the starting word index of the last window that selected the
    boundary; at the start or end of a text it equals ``words``.
    """

    text: np.ndarray
    place: np.ndarray
    words: np.ndarray
    last_window: np.ndarray


class ChunkRuns(NamedTuple):
    """Ordered runs of whole chunks. ``start`` and ``end`` are byte offsets within the run's ``text``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digest: np.ndarray


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit ``hash = (hash << 1) + GEAR[byte]`` at each byte, doubling the window each pass."""
    hashes, width = GEAR[data], 1
    while width < GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> ChunkBoundaries:
    """Find the chunk boundaries in a buffer of concatenated texts. Each text is chunked independently."""
    is_space = data == _SPACE
    follows_separator = np.concatenate([[True], is_space])
    follows_separator[offsets] = True
    is_ideograph = (data >= _IDEOGRAPH_LEAD_BYTES[0]) & (
        data <= _IDEOGRAPH_LEAD_BYTES[1]
    )
    word_starts = np.flatnonzero(follows_separator[:-1] & ~is_space | is_ideograph)
    first_words = np.searchsorted(word_starts, offsets)
    text_ids = np.arange(len(offsets) - 1)
    word_text_ids = np.repeat(text_ids, np.diff(first_words))

    has_full_window = word_starts - offsets[word_text_ids] >= GEAR_WINDOW
    hashes = np.where(
        has_full_window, compute_gear_hashes(data)[word_starts - 1], np.int32(-1)
    )
    window_starts = np.flatnonzero(
        word_text_ids[MAX_CHUNK_WORDS - 1 :] == word_text_ids[: 1 - MAX_CHUNK_WORDS]
    )
    window_argmax = _sliding_argmax(hashes)[window_starts]
    is_last_window = np.diff(window_argmax, append=-1) != 0

    boundary_words = window_argmax[is_last_window]
    columns = zip(
        (text_ids, offsets[:-1], first_words[:-1], first_words[:-1]),
        (
            word_text_ids[boundary_words],
            word_starts[boundary_words],
            boundary_words,
            window_starts[is_last_window],
        ),
        (text_ids, offsets[1:], first_words[1:], first_words[1:]),
    )
    boundaries = ChunkBoundaries(*map(np.concatenate, columns))
    order = np.argsort(boundaries.text, kind="stable")
    return ChunkBoundaries(*(column[order] for column in boundaries))


def hash_chunk_runs(data: np.ndarray, offsets: np.ndarray, min_words: int) -> ChunkRuns:
    """Hash the chunks from each boundary to the boundary selected by the window ``min_words`` words later.

    Texts that share a passage of ``min_words`` + 26 words always share a run: filling the rolling hash takes
    at most nine words, the next window selects a start within eight more, and the end window takes nine.

    Each text's last run is also hashed through to the end of the text, so the runs cover all of it. Texts
    shorter than ``min_words`` words produce no runs. All ASCII whitespace is normalized to spaces.
    """
    data = _WHITE_SPACE_TO_SPACE[data]
    boundaries = find_chunk_boundaries(data, offsets)
    text_end = np.searchsorted(boundaries.text, boundaries.text, "right") - 1
    run_end = np.searchsorted(boundaries.last_window, boundaries.words + min_words)
    in_bounds = run_end <= text_end
    needs_tail_run = in_bounds & ~np.roll(in_bounds, -1) & (run_end < text_end)

    first = np.concatenate([np.flatnonzero(in_bounds), np.flatnonzero(needs_tail_run)])
    last = np.concatenate([run_end[in_bounds], text_end[needs_tail_run]])
    order = np.argsort(first, kind="stable")
    text_ids = boundaries.text[first[order]]
    starts = boundaries.place[first[order]]
    ends = boundaries.place[last[order]]

    content = data.tobytes()
    digest_iter = (
        xxh3_64_intdigest(content[start:end])
        for start, end in zip(starts.data, ends.data)
    )
    digests = np.fromiter(digest_iter, np.uint64, len(text_ids)).view(np.int64)
    runs = ChunkRuns(
        text_ids,
        *((pos - offsets[text_ids]).astype(np.int32) for pos in (starts, ends)),
        digests
    )
    return _drop_redundant_runs(runs)


def _sliding_argmax(hashes: np.ndarray) -> np.ndarray:
    """Return the index of the maximum hash in the window starting at each word, taking the last on ties."""
    keys = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
    max_keys = keys.copy()
    for step in range(1, MAX_CHUNK_WORDS):
        np.maximum(max_keys[:-step], keys[step:], out=max_keys[:-step])
    return max_keys & 0xFFFFFFFF


def _drop_redundant_runs(runs: ChunkRuns) -> ChunkRuns:
    """Drop redundant identical runs from repetitive text. One per half run length preserves coverage."""
    is_duplicate = (runs.digest[1:] == runs.digest[:-1]) & (
        runs.text[1:] == runs.text[:-1]
    )
    interior = np.flatnonzero(is_duplicate[:-1] & is_duplicate[1:]) + 1
    prev_start, start, next_start = (runs.start[interior + step] for step in (-1, 0, 1))
    half_length = np.maximum((runs.end[interior] - start) // 2, 1)
    redundant = interior[
        (prev_start // half_length == start // half_length)
        & (next_start - start <= half_length)
    ]
    return ChunkRuns(*(np.delete(column, redundant) for column in runs))
