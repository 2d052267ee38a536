"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Token ids are emitted on the earliest arc that determines them. Words with a common suffix then often
reach equivalent states, which are deduplicated. The transducer is stored as one flat array of 32-bit
integers, so all workers on a machine can share it as a memory-mapped file.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from chargelens.llm.batches import lengths_to_offsets, strings_to_buffers
from chargelens.llm.vocabulary import Tokens

_END_OF_WORD = 256
_NUM_SYMBOLS = 257
_STORAGE_DTYPE = np.dtype("<i4")

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize a transducer that accepts exactly the words in ``entries``.

    The layout is the arc count, the initial state, the arc keys (state and symbol, in ascending
    order), the arc targets, the arc output offsets, and the outputs.
    """
    states: dict[tuple, int] = {}

    def build_state(group: Sequence[_Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for symbol, members in groupby(group, lambda entry: entry[0][depth]):
            branch = list(members)
            output_prefix = commonprefix([ids for _, ids in branch])
            target = build_state(
                [] if symbol == _END_OF_WORD else branch, depth + 1, len(output_prefix)
            )
            arcs.append((symbol, target, output_prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    initial_state = build_state(
        sorted(((*word, _END_OF_WORD), tuple(ids)) for word, ids in entries.items()),
        0,
        0,
    )
    arcs = [
        (state * _NUM_SYMBOLS + symbol, *rest)
        for out_arcs, state in states.items()
        for symbol, *rest in out_arcs
    ]
    keys, targets, outputs = zip(*arcs) if arcs else ((), (), ())
    output_offsets = lengths_to_offsets(
        np.array([len(output) for output in outputs], np.int64)
    ).tolist()
    ids = (token_id for output in outputs for token_id in output)
    return np.array(
        [len(arcs), initial_state, *keys, *targets, *output_offsets, *ids],
        _STORAGE_DTYPE,
    ).tobytes()


class Lexicon:
    """A compiled transducer, read lazily from a memory-mapped file."""

    def __init__(self, path: str) -> None:
        data = np.asarray(np.memmap(path, _STORAGE_DTYPE, "r"))
        num_arcs, self.initial = data[:2].tolist()
        sections = np.split(data[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1])
        self.keys, self.targets, self.bounds, self.outputs = sections

    def look_up(self, words: pa.Array) -> Tokens:
        """Return the token ids of known words. Traversal is vectorized across words, one byte per step."""
        data, offsets = strings_to_buffers(words)
        symbols = np.insert(data.astype(_STORAGE_DTYPE), offsets[1:], _END_OF_WORD)
        word_idx = np.arange(len(words) if len(self.keys) else 0)
        position = offsets[word_idx] + word_idx
        state = np.full(len(word_idx), self.initial, _STORAGE_DTYPE)
        is_known = np.zeros(len(words), bool)
        transitions = [(word_idx[:0], word_idx[:0])]
        while len(word_idx):
            key = state * _NUM_SYMBOLS + symbols[position]
            arc_idx = np.searchsorted(self.keys, key).clip(max=len(self.keys) - 1)
            has_arc = self.keys[arc_idx] == key
            is_word_end = symbols[position] == _END_OF_WORD
            transitions.append((word_idx[has_arc], arc_idx[has_arc]))
            is_known[word_idx[has_arc & is_word_end]] = True
            is_active = has_arc & ~is_word_end
            word_idx = word_idx[is_active]
            position = position[is_active] + 1
            state = self.targets[arc_idx[is_active]]

        word_idx, arc_idx = map(np.concatenate, zip(*transitions))
        word_idx, arc_idx = word_idx[is_known[word_idx]], arc_idx[is_known[word_idx]]
        output_lengths = self.bounds[arc_idx + 1] - self.bounds[arc_idx]
        shifts = np.repeat(
            self.bounds[arc_idx] - lengths_to_offsets(output_lengths)[:-1],
            output_lengths,
        )
        return Tokens(
            np.repeat(word_idx, output_lengths),
            self.outputs[shifts + np.arange(len(shifts))],
        )
