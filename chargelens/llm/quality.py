"""Heuristic quality filters, defined as thresholds and compiled into one projection of built-in functions.

Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
The ratios follow those published with the Gopher corpus (Rae et al., 2021).
"""

from collections.abc import Collection, Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.frames import make_struct
from chargelens.llm.corpus import DOC_ID, TEXT, sanitized_text
from chargelens.llm.expressions import let

REPEAT_WINDOW = 8


class Threshold(NamedTuple):
    """Inclusive bounds that the metric named by ``measure`` must satisfy for a text to pass."""

    measure: str
    minimum: float = -inf
    maximum: float = inf


THRESHOLDS = (
    Threshold("n_words", minimum=20),
    Threshold("mean_word_length", minimum=3, maximum=10),
    Threshold("symbols_per_word", maximum=0.1),
    Threshold("capital_share", maximum=0.4),
    Threshold("stop_word_share", minimum=0.04),
    Threshold("repeat_word_share", maximum=0.3),
    Threshold("duplicate_line_share", maximum=0.4),
    Threshold("bullet_line_share", maximum=0.9),
    Threshold("ellipsis_line_share", maximum=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_BULLET = r"^\s*+[-*•‣◦]\s"
_ELLIPSIS = r"(?:\.\.\.|…)\s*+\z"


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and the `quality_report` fields for every row, including duplicates."""
    report = quality_report(TEXT, thresholds, stop_words)
    return docs.select(DOC_ID, report.alias("report")).select(DOC_ID, "report.*")


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Filter ``docs`` to the rows that pass every threshold."""
    return docs.where(quality_report(TEXT, thresholds, stop_words)["kept"])


def quality_report(
    text: Column | str,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of quality metrics, the ``failed`` metric names, and ``kept`` (true if none failed).

    Null text has no words, and ratios with a zero denominator are 0. Thresholds may refer to any of
    the reported counts and ratios; an unknown name raises ValueError.
    """

    def apply_thresholds(counts: Column) -> Column:
        metrics = _compute_metrics(counts)
        if unknown := {threshold.measure for threshold in thresholds} - metrics.keys():
            raise ValueError(
                f"Unknown measures {sorted(unknown)}; choose from {list(metrics)}."
            )
        violations = (
            F.when(~metrics[name].between(minimum, maximum), name)
            for name, minimum, maximum in thresholds
        )
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return make_struct(**metrics, failed=failed, kept=F.size(failed) == 0)

    def tokenize_and_count(clean_text: Column) -> Column:
        tokenized = make_struct(
            words=F.regexp_extract_all(clean_text, F.lit(_WORD), 0),
            lines=F.filter(F.split(clean_text, "\n"), lambda line: line.rlike(_WORD)),
        )
        return let(
            tokenized,
            lambda parts: _compute_counts(
                clean_text, parts["words"], parts["lines"], stop_words
            ),
        )

    return let(let(sanitized_text(text), tokenize_and_count), apply_thresholds)


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted(
        {
            case(word)
            for word in stop_words
            for case in (str.lower, str.capitalize, str.upper)
        }
    )
    return make_struct(
        n_words=F.size(words),
        word_chars=F.length(F.array_join(words, "")),
        n_symbols=F.regexp_count(text, F.lit(_SYMBOL)),
        n_capitals=F.regexp_count(text, F.lit(r"\p{Lu}")),
        n_stop_words=F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        n_repeat_words=_count_repeated_words(words),
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        n_bullet_lines=F.size(F.filter(lines, lambda line: line.rlike(_BULLET))),
        n_ellipsis_lines=F.size(F.filter(lines, lambda line: line.rlike(_ELLIPSIS))),
    )


def _compute_metrics(counts: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return F.coalesce(
            F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
        )

    reported_counts = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    return {
        **{name: counts[name].cast("long") for name in reported_counts},
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "stop_word_share": ratio("n_stop_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "bullet_line_share": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_share": ratio("n_ellipsis_lines", "n_lines"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length `REPEAT_WINDOW` that occur more than once in the text."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous, following = (
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (ngram["window"] == previous) | (ngram["window"] == following)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(dup_starts: Column) -> Column:
        new_word_counts = F.transform(
            dup_starts,
            lambda start, index: F.least(
                start - F.get(dup_starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    # Most texts have no duplicate n-grams, and counting distinct hashes rules them out faster than sorting.
    n_distinct = F.size(
        F.array_distinct(F.transform(starts, lambda start: F.xxhash64(ngram_at(start))))
    )
    may_repeat = (F.size(words) > REPEAT_WINDOW) & (
        n_distinct <= F.size(words) - REPEAT_WINDOW
    )
    ngrams = F.transform(
        starts,
        lambda start: make_struct(
            window=F.array_join(ngram_at(start), " "), start=start
        ),
    )
    return F.when(
        may_repeat, let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered)
    ).otherwise(0)
