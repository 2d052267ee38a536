"""Brute-force reference implementations of the corpus operators in plain Python."""

import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Row
from xxhash import xxh64_intdigest

Span = tuple[str, int, int]

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card_number(match: re.Match) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(_extract_digits(match)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(float, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def find_rule_spans(text: str | None, rules: dict) -> list[Span]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans: Iterable[Span]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Return the SimHash of the text as an unsigned 64-bit integer."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def hamming_groups(hashes: Iterable[int], max_distance: int) -> set[frozenset[int]]:
    """Return the connected components of hashes within `max_distance` bits, comparing all pairs."""
    unvisited, components = set(hashes), set()
    while unvisited:
        component = [unvisited.pop()]
        for current in component:
            neighbors = {
                other
                for other in unvisited
                if ((current ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components.add(frozenset(component))
    return components


def top_k(
    queries: Sequence[tuple], vectors: Sequence[tuple], k: int
) -> list[tuple[int, int, int, int]]:
    results = []
    for query_id, query in queries:
        scores = [
            (
                min(
                    max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1
                ),
                vec_id,
            )
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_scores = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_scores, 1)
        ]
    return sorted(results)


def unpack_sequences(
    segments: Sequence[Row], capacity: int
) -> tuple[dict[int, list[int]], float]:
    """Return token ids per document and the padding ratio, asserting segments are contiguous and within capacity."""
    doc_token_ids = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == len(doc_token_ids[segment.doc_id])
        doc_token_ids[segment.doc_id] += struct.unpack(
            f"<{segment.length}I", segment.ids
        )
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == sequence_lengths[segment.sequence_id]
            and segment.length > 0
        )
        assert segment.doc_tokens == len(doc_token_ids[segment.doc_id])
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values()) <= capacity
    return doc_token_ids, 1 - sum(sequence_lengths.values()) / (
        capacity * len(sequence_lengths)
    )
