"""Find, format and mask text spans using built-in Spark functions.

A span is a struct with ``start`` and ``end`` (zero-based code point offsets, end exclusive) and ``kind``.
Each text's spans are stored in an array on the same row, so these operations require no shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.frames import make_struct
from chargelens.llm.corpus import DOC_ID, sanitized_text
from chargelens.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 40

_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has ``start``, ``end`` and ``value`` fields. ``before`` and ``after`` hold up to
    `CONTEXT_CHARS` characters of context, truncated at the adjacent match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        offset_deltas = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            prefix_scan(offset_deltas, lambda acc, delta: acc + delta),
            lambda end, index: make_struct(
                start=end - F.length(values[index]),
                end=end,
                value=values[index],
                before=F.right(gaps[index], F.lit(CONTEXT_CHARS)),
                after=F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def span(
    match: Column, kind: Column | str, is_base: Column | bool, score: Column
) -> Column:
    """Build a span struct. ``is_base`` flags a rule-based match, regardless of the model ``score``."""
    return make_struct(
        start=match["start"], end=match["end"], kind=kind, is_base=is_base, score=score
    )


def concat_and_sort(span_arrays: Iterable[Column], kinds: Sequence[str]) -> Column:
    """Concatenate span arrays and sort by start, then by the kind's position in ``kinds``, then by end."""

    def with_sort_key(s: Column) -> Column:
        return make_struct(
            start=s["start"],
            rank=F.array_position(F.lit(list(kinds)), s["kind"]),
            span=s,
        )

    return F.sort_array(F.transform(F.concat(*span_arrays), with_sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a string, e.g. 'email:4:20,ip:31:42'."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def summarize_spans(spans_df: DataFrame, counted_kinds: Sequence[str]) -> DataFrame:
    """Return each document's base span counts by kind, base span hash, and `format_spans` of all ``spans``."""
    base_spans = F.filter("spans", lambda s: s["is_base"])

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return spans_df.select(
        DOC_ID,
        *map(count_kind, counted_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def masked(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind, e.g. '[EMAIL]'. ``spans`` must be sorted by start.

    Overlapping spans merge into one mask with the first span's kind. Text without spans is unchanged.
    """

    def apply_masks(
        sorted_spans: Column, running_max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 allows constant-time slicing. Prepend a BOM so decoding never strips one from the text.
            slice_bytes = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), slice_bytes), "UTF-32")

        def build_masked_segment(s: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            mask = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
            return F.when(
                s["start"] >= prev_end, F.concat(slice_text(prev_end, s["start"]), mask)
            )

        tail = slice_text(
            F.element_at(running_max_ends, -1), F.shiftright(F.length(utf32_bytes), 2)
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_masked_segment), ""), tail
        )

    def apply_masks_if_any(sorted_spans: Column) -> Column:
        bindings = make_struct(
            reach=prefix_scan(
                sorted_spans["end"], lambda left, right: F.greatest(left, right)
            ),
            wide=F.encode(sanitized_text(text), "UTF-32"),
        )
        masked_text = let(
            bindings,
            lambda bound: apply_masks(sorted_spans, bound["reach"], bound["wide"]),
        )
        return F.when(F.size(sorted_spans) > 0, masked_text).otherwise(text)

    return let(spans, apply_masks_if_any)
