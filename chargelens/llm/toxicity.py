"""Score toxicity by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. A window is flagged when its
compressed size with the toxic dictionary is both small and clearly below its size with the ordinary one.
These thresholds, and the logistic regression that maps flagged windows to a probability, are calibrated
on documents held out from dictionary training.

Nearly all of a toxic document is ordinary prose, and an insult saves only a few bytes. The toxic
dictionary is therefore trained only on discriminative windows, and each window is a single word: in
longer windows, chance matches outweigh the saving. Scripts without spaces must be segmented first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.llm.batches import (
    apply_text_udf,
    strings_to_buffers,
    strings_from_buffers,
)
from chargelens.llm.corpus import DOC_ID, TEXT, sanitized_text
from chargelens.llm.learning import balanced_sample, fit_logistic, sigmoid

REJECTION_THRESHOLD = 0.7

_FOLDS = 4
_TOP_K_THRESHOLDS = 2
# A full dictionary match compresses to at most 12 bytes, so a lower ceiling would miss known words.
_MAX_COMPRESSED_LENGTHS = range(12, 18)
# A higher ceiling is selected only if it reduces the loss by more than this many nats.
_CHANCE_GAIN = 2
_MARGINS = range(1, 7)
# Large enough to leave the intercept effectively unregularized. Otherwise the length feature acts as
# a proxy for it and lowers the scores of long texts.
_CONSTANT = 100.0
_TOXIC_DICTIONARY_BYTES = 128 << 10
_ORDINARY_DICTIONARY_BYTES = 16 << 10
_MAX_DICTIONARY_SAMPLES = 50_000
_STEM_CHARS = (4, 5, 6, 7)
_MIN_TOXIC_SHARE = 0.75
_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


class Threshold(NamedTuple):
    """Flags windows whose toxic length is at most ``ceiling`` and at least ``margin`` below the ordinary length."""

    ceiling: int
    margin: int

    def marks(
        self, toxic_lengths: np.ndarray, ordinary_lengths: np.ndarray
    ) -> np.ndarray:
        return (toxic_lengths <= self.ceiling) & (
            ordinary_lengths - toxic_lengths >= self.margin
        )


class _Windows(NamedTuple):
    """Dictionary-encoded windows: the ``distinct`` values, and a ``window`` and ``text`` index per occurrence."""

    distinct: pa.Array
    window: np.ndarray
    text: np.ndarray
    text_count: int

    def within(self, text_mask: np.ndarray) -> "_Windows":
        mask = text_mask[self.text]
        return self._replace(window=self.window[mask], text=self.text[mask])

    def variety(self, context_ids: np.ndarray) -> np.ndarray:
        """Count the distinct ``context_ids`` that each distinct window occurs with."""
        pairs = _sorted_unique(self.window.astype(np.int64) << 32 | context_ids)
        return np.bincount(pairs >> 32, minlength=len(self.distinct))

    def evidence(self, is_flagged: np.ndarray) -> np.ndarray:
        """Return log1p of each text's flagged window count, with diminishing weight for repeats."""
        mask = is_flagged[self.window]
        flagged_pairs = self.text[mask].astype(np.int64) << 32 | self.window[mask]
        pairs, counts = np.unique(flagged_pairs, return_counts=True)
        return np.log1p(np.bincount(pairs >> 32, 2 - 1 / counts, self.text_count))

    def baseline(self) -> list[np.ndarray]:
        """Return the dictionary-independent features: a constant and log1p of the window count."""
        lengths = np.bincount(self.text, minlength=self.text_count)
        return [np.full(self.text_count, _CONSTANT), np.log1p(lengths)]


@dataclass(frozen=True)
class ToxicityModel:
    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    thresholds: tuple[Threshold, ...]
    coefficients: tuple[float, ...]

    def score(self, texts: pa.Array) -> pa.Array:
        windows = _tokenize(texts)
        toxic_lengths = _compressed_lengths(windows.distinct, self.toxic_dictionary)
        # A window above every ceiling can never be flagged, so skip computing its ordinary length.
        is_candidate = toxic_lengths <= max(
            (threshold.ceiling for threshold in self.thresholds), default=0
        )
        ordinary_lengths = np.zeros_like(toxic_lengths)
        ordinary_lengths[is_candidate] = _compressed_lengths(
            windows.distinct.filter(is_candidate), self.ordinary_dictionary
        )
        constant, log_length = windows.baseline()
        evidence = [
            windows.evidence(threshold.marks(toxic_lengths, ordinary_lengths))
            for threshold in self.thresholds
        ]
        log_odds = sum(
            weight * feature
            for weight, feature in zip(
                self.coefficients, [constant, log_length, *evidence]
            )
        )
        return pa.array(np.where(log_length > 0, sigmoid(log_odds), 0.0))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_example_chars: int = 12_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Uses a class-balanced sample of at most ``max_examples`` labels and excludes documents longer than
    ``max_example_chars``. Null ids and labels are ignored. For duplicate ids, the text that sorts first
    is used. With fewer than two classes, scores depend only on the proportion of positive labels.
    """
    non_null_labels = labels.select(
        DOC_ID, F.col("toxic").cast("int").alias("toxic")
    ).dropna()
    sampled_labels = balanced_sample(
        non_null_labels.where(F.col("toxic").isin(0, 1)), "toxic", max_examples
    )
    examples = (
        docs.select(DOC_ID, TEXT)
        .join(F.broadcast(sampled_labels), DOC_ID)
        .groupBy(*sampled_labels.columns)
        .agg(F.min(sanitized_text()).alias(TEXT))
        .where(F.length(TEXT) <= max_example_chars)
        .toArrow()
        .sort_by([(DOC_ID, "ascending"), ("toxic", "ascending")])
    )
    texts = examples[TEXT].combine_chunks()
    return _train(
        _tokenize(texts),
        examples["toxic"].to_numpy() == 1,
        examples["weight"].to_numpy(),
    )


def toxicity_score(model: ToxicityModel, text: Column | str = TEXT) -> Column:
    """Return the probability that the text as a whole is toxic. Null texts and texts without words score 0."""
    return apply_text_udf(model.score, "double", text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the `toxicity_score` as ``score`` for every row, including duplicates."""
    return docs.select(DOC_ID, toxicity_score(model).alias("score"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    rejection_threshold: float = REJECTION_THRESHOLD,
) -> DataFrame:
    """Keep the rows of ``docs`` that score below ``rejection_threshold``. Requires no shuffle."""
    return docs.where(toxicity_score(model) < rejection_threshold)


def _train(
    windows: _Windows, is_toxic: np.ndarray, weights: np.ndarray
) -> ToxicityModel:
    """Train the model, using out-of-fold features to select the most predictive thresholds."""
    evidence = {
        Threshold(*pair): np.zeros(len(is_toxic))
        for pair in product(_MAX_COMPRESSED_LENGTHS, _MARGINS)
    }
    for fold in range(_FOLDS):
        is_holdout = np.arange(len(is_toxic)) % _FOLDS == fold
        holdout = windows.within(is_holdout)
        window_ids = _sorted_unique(holdout.window)
        lengths = np.zeros((2, len(windows.distinct)), np.int32)
        for row, dictionary in zip(
            lengths, _train_dictionaries(windows.within(~is_holdout), is_toxic)
        ):
            row[window_ids] = _compressed_lengths(
                windows.distinct.take(window_ids), dictionary
            )
        for threshold, per_text_evidence in evidence.items():
            per_text_evidence += holdout.evidence(threshold.marks(*lengths))

    baseline = windows.baseline()
    weights = weights * len(weights) / max(weights.sum(), 1)

    def calibrate(thresholds: Sequence[Threshold]) -> tuple[np.ndarray, float]:
        features = np.column_stack(
            [*baseline, *(evidence[threshold] for threshold in thresholds)]
        )
        return fit_logistic(
            features, is_toxic, weights, np.zeros(features.shape[1]), pull=0.05
        )

    selected: tuple[Threshold, ...] = ()
    for _ in range(_TOP_K_THRESHOLDS):
        fits = {
            (*selected, candidate): calibrate((*selected, candidate))
            for candidate in evidence
            if candidate not in selected
        }
        # Require positive coefficients: if a flagged window lowered the score, padding could hide an insult.
        losses = {
            subset: loss
            for subset, (coefficients, loss) in fits.items()
            if (coefficients[len(baseline) :] > 0).all()
        }
        near_optimal = [
            subset
            for subset, loss in losses.items()
            if loss <= min(losses.values()) + _CHANCE_GAIN
        ]
        selected = min(
            near_optimal,
            key=lambda subset: (subset[-1].ceiling, losses[subset]),
            default=selected,
        )
    return ToxicityModel(
        *_train_dictionaries(windows, is_toxic),
        selected,
        tuple(calibrate(selected)[0].tolist()),
    )


def _train_dictionaries(windows: _Windows, is_toxic: np.ndarray) -> tuple[bytes, bytes]:
    toxic = windows.within(is_toxic)
    ordinary = windows.within(~is_toxic)
    is_discriminative = _find_discriminative_windows(toxic, ordinary)
    return (
        _train_dictionary(
            windows.distinct,
            toxic.window[is_discriminative[toxic.window]],
            _TOXIC_DICTIONARY_BYTES,
        ),
        _train_dictionary(
            windows.distinct,
            ordinary.window[~is_discriminative[ordinary.window]],
            _ORDINARY_DICTIONARY_BYTES,
        ),
    )


def _find_discriminative_windows(toxic: _Windows, ordinary: _Windows) -> np.ndarray:
    """Return a mask of distinct windows significantly overrepresented in toxic documents, alone or by stem.

    A window counts at most once per distinct neighbour, so duplicate documents count as one.
    """

    def count_occurrences(windows: _Windows) -> np.ndarray:
        contexts = windows.text, np.roll(windows.window, 1), np.roll(windows.window, -1)
        return np.minimum.reduce(
            [windows.variety(context_ids) for context_ids in contexts]
        )

    toxic_counts = count_occurrences(toxic)
    ordinary_counts = count_occurrences(ordinary)
    expected_share = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + ordinary_counts.sum() + 2
    )

    def is_overrepresented(group_ids: np.ndarray) -> np.ndarray:
        hits = np.bincount(group_ids, toxic_counts)
        total = np.bincount(group_ids, toxic_counts + ordinary_counts)
        share = (hits / np.maximum(total, 1)).clip(1e-9, 1 - 1e-9)
        log_likelihood_ratio = hits * np.log(share / expected_share) + (
            total - hits
        ) * np.log((1 - share) / (1 - expected_share))
        # By the Chernoff bound, at most about one group exceeds this threshold by chance.
        is_significant = log_likelihood_ratio >= np.log(np.count_nonzero(total > 1) + 1)
        return (
            is_significant
            & (hits > 1)
            & (share >= max(_MIN_TOXIC_SHARE, expected_share))
        )[group_ids]

    stems = (
        pc.utf8_slice_codeunits(toxic.distinct, 0, chars).dictionary_encode()
        for chars in _STEM_CHARS
    )
    groupings = [
        np.arange(len(toxic_counts)),
        *(stem.indices.to_numpy() for stem in stems),
    ]
    return np.any(
        [is_overrepresented(group_ids) for group_ids in groupings], axis=0
    ) & (toxic_counts > ordinary_counts)


def _train_dictionary(
    distinct_windows: pa.Array, occurrences: np.ndarray, max_bytes: int
) -> bytes:
    """Train a zstandard dictionary on the given window occurrences and return its content."""
    sampled_ids = np.random.default_rng(0).permutation(occurrences)[
        :_MAX_DICTIONARY_SAMPLES
    ]
    samples = _encode_windows(distinct_windows.take(sampled_ids))
    unique_samples = list(dict.fromkeys(samples))
    size = min(max_bytes, 2 * sum(map(len, unique_samples)))
    try:
        content = zstandard.train_dictionary(
            size, samples, k=1024, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples; in that case they all fit and are appended below.
        content = b""
    for sample in unique_samples:
        if len(content) + len(sample) <= max_bytes and sample not in content:
            content += sample
    return content


def _compressed_lengths(windows: pa.Array, dictionary_content: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=6,
        min_match=6,
        write_content_size=False,
    )
    # Load the dictionary as raw content, without entropy tables, so savings come only from text matches.
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content.ljust(8, b"\0"), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(
        map(len, map(compress, _encode_windows(windows))), np.int32, len(windows)
    )


def _encode_windows(windows: pa.Array) -> list[bytes]:
    """Encode windows as UTF-16 so that even short words reach the compressor's minimum match length.

    The bracket delimiters make a substring of a known word compress clearly worse than the whole word.
    """
    return [
        f"[({window})]".encode("utf-16-le")
        for window in windows.to_numpy(zero_copy_only=False)
    ]


def _tokenize(texts: pa.Array) -> _Windows:
    """Split texts into lowercase alphanumeric tokens."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")
    )
    data, offsets = strings_to_buffers(normalized)
    tokens = pc.ascii_split_whitespace(
        strings_from_buffers(_ASCII_PUNCTUATION_TO_SPACE[data], offsets)
    )
    encoded = tokens.flatten().dictionary_encode()
    window_ids = encoded.indices.to_numpy()
    text_ids = pc.list_parent_indices(tokens).to_numpy().astype(np.int32)
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[window_ids]
    return _Windows(
        encoded.dictionary, window_ids[is_word], text_ids[is_word], len(texts)
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]
