"""Language identification with a small byte-level convolutional network.

Bytes are embedded, convolved with filters of several widths, max-pooled over a window and classified
with a softmax. Each text is split into fixed-length windows, all of which contribute to the prediction.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    apply_text_udf,
    strings_to_buffers,
)
from chargelens.llm.corpus import DOC_ID, TEXT
from chargelens.llm.learning import balanced_sample

UNDETERMINED = "und"
WINDOW_BYTES = 96
FILTER_WIDTHS = (2, 3, 5)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING = 256
_EMBEDDING_SIZE = 8
_EXCERPT_BYTES = 512
_TRAINING_BATCH_SIZE = 128
_SCORING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_MOMENTUM, _VARIANCE_MOMENTUM = 0.9, 0.999
_TRUNCATION_RATE = 0.3


class Network(NamedTuple):
    """Network weights. Filters are zero-padded to the maximum width so one matmul applies them all."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the feature maps, indexed by position, window and filter."""
        embedded = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*ngrams.shape[:2], -1)

    def classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled features and the logits for each window."""
        features = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        return features, features @ self.output + self.output_bias

    def gradient(self, ngrams: np.ndarray, targets: np.ndarray) -> "Network":
        """Return the mean cross-entropy gradient, backpropagated only through each filter's argmax."""
        feature_maps = self.convolve(ngrams)
        features, logits = self.classify(feature_maps)
        window_idx = np.arange(len(targets))
        grad_logits = _softmax(logits)
        grad_logits[window_idx, targets] -= 1
        grad_logits /= len(targets)
        grad_features = grad_logits @ self.output.T * (features > 0)

        argmax_ngrams = ngrams[feature_maps.argmax(axis=0), window_idx[:, None]]
        inputs = self.embedding[argmax_ngrams].reshape(*features.shape, -1)
        grad_inputs = (grad_features[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        grad_embedding = [
            np.bincount(argmax_ngrams.ravel(), column, len(self.embedding))
            for column in grad_inputs.T
        ]
        return Network(
            np.column_stack(grad_embedding),
            np.einsum("wfi,wf->if", inputs, grad_features) * (self.filters != 0),
            grad_features.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Network | None

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            probabilities = self._probabilities(
                *strings_to_buffers(texts.filter(has_letter))
            )
            labels[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1)
        return pa.record_batch(
            {"language": pa.array(labels, pa.string()), "score": scores}
        ).to_struct_array()

    def _probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the softmax of each text's mean window logits, weighted by window length in bytes."""
        window_offsets = lengths_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
        text_idx = offsets_to_parent_indices(window_offsets)
        starts = (
            offsets[text_idx]
            + (np.arange(len(text_idx)) - window_offsets[text_idx]) * WINDOW_BYTES
        )
        ends = offsets[text_idx + 1]
        logits = np.empty((len(text_idx), len(self.languages)))
        for batch_start in range(0, len(text_idx), _SCORING_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SCORING_BATCH_SIZE)
            feature_maps = self.network.convolve(
                extract_byte_ngrams(data, starts[batch], ends[batch])
            )
            _, logits[batch] = self.network.classify(feature_maps)
        logits *= np.minimum(ends - starts, WINDOW_BYTES)[:, None]
        return _softmax(
            np.add.reduceat(logits, window_offsets[:-1]) / np.diff(offsets)[:, None]
        )


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_examples: int = 20_000,
    filters_per_width: int = 16,
    steps: int = 600,
) -> LanguageModel:
    """Train a classifier that predicts ``label_col`` from the text alone.

    The training sample has at most ``max_examples`` excerpts of up to 512 bytes, balanced across languages
    and each taken from a pseudorandom offset in its document. Null labels and empty texts are ignored.
    With no examples, the model predicts 'und' for every text. For dozens of languages, use more filters
    and steps than the defaults.
    """
    num_start_positions = F.greatest(
        F.octet_length(TEXT) - (_EXCERPT_BYTES - 1), F.lit(1)
    )
    start = F.pmod(F.xxhash64(TEXT), num_start_positions).cast("int") + 1
    excerpts_df = docs.select(
        F.col(label_col).cast("string").alias("label"),
        F.substring(F.col(TEXT).cast("binary"), start, _EXCERPT_BYTES).alias("excerpt"),
    )
    examples = (
        balanced_sample(excerpts_df, "label", max_examples)
        .where(F.length("excerpt") > 0)
        .toArrow()
        .sort_by([("label", "ascending"), ("excerpt", "ascending")])
    )
    if not len(examples):
        return LanguageModel((), None)
    labels = examples["label"].combine_chunks().dictionary_encode()
    data, offsets = strings_to_buffers(examples["excerpt"].combine_chunks())
    network = _train(data, offsets, labels.indices.to_numpy(), filters_per_width, steps)
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network)


def detect_language(model: LanguageModel, text: Column | str = TEXT) -> Column:
    """Return a struct with the full text's most likely ``language`` and its probability, ``score``.

    Texts that are null or contain no letters get 'und' with a score of 0. Ties go to the language that
    sorts first.
    """
    return apply_text_udf(
        model.predict, "struct<language: string, score: double>", text
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the `detect_language` fields for every row, including duplicates."""
    return docs.select(DOC_ID, detect_language(model).alias("found")).select(
        DOC_ID, "found.*"
    )


def extract_byte_ngrams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return byte n-grams of the maximum filter width, indexed by position and window.

    N-grams may extend past their window, and are padded from ``ends`` onward.
    """
    positions = starts + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)[:, None]
    symbols = np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(_PADDING)
    )
    return sliding_window_view(symbols, _MAX_FILTER_WIDTH, axis=0)


def init_network(
    rng: np.random.Generator, num_classes: int, filters_per_width: int
) -> Network:
    fan_in = np.repeat(FILTER_WIDTHS, filters_per_width) * _EMBEDDING_SIZE
    filter_mask = np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None] < fan_in
    weights = (
        rng.normal(size=(_PADDING + 1, _EMBEDDING_SIZE)) / 2,
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(size=(len(fan_in), num_classes)) / len(fan_in),
        np.zeros(num_classes),
    )
    return Network(*(param.astype(np.float32) for param in weights))


def _train(
    data: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    filters_per_width: int,
    steps: int,
) -> Network:
    """Train with Adam on random excerpt windows, truncating some so the model also handles short texts."""
    rng = np.random.default_rng(0)
    network = init_network(rng, targets.max() + 1, filters_per_width)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        example_idx = rng.integers(len(targets), size=_TRAINING_BATCH_SIZE)
        ends = offsets[example_idx + 1]
        starts = rng.integers(
            offsets[example_idx],
            np.maximum(ends - WINDOW_BYTES, offsets[example_idx]) + 1,
        )
        truncated_ends = np.minimum(
            ends,
            starts
            + rng.integers(_MAX_FILTER_WIDTH, WINDOW_BYTES, _TRAINING_BATCH_SIZE),
        )
        ends = np.where(
            rng.random(_TRAINING_BATCH_SIZE) < _TRUNCATION_RATE, truncated_ends, ends
        )
        grads = network.gradient(
            extract_byte_ngrams(data, starts, ends), targets[example_idx]
        )

        bias_correction = np.sqrt(1 - _VARIANCE_MOMENTUM**step) / (1 - _MOMENTUM**step)
        step_size = _LEARNING_RATE * (1 - (step - 1) / steps) * bias_correction
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _VARIANCE_MOMENTUM) * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
