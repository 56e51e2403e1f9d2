"""Find and replace text spans using only built-in Spark functions, in near-linear time and without a shuffle.

A span's ``start`` and ``end`` are zero-based code point offsets, and ``end`` is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
)

from cardsentry.llm.rows import struct_of

CONTEXT_CHARS = 160

_UTF32_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of counts in O(log n) passes, doubling the stride each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda total, i: merge(total, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(bound: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(bound) + 1).cast("int")), bound, scan_step
        )

    return bind(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost, non-overlapping matches of ``pattern``, which must never produce an empty match.

    Each match is a struct of ``start``, ``end`` and ``value``.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda end, i: struct_of(
                start=end - length(matches[i]), end=end, value=matches[i]
            ),
        )

    def build_spans_if_any(matches: Column) -> Column:
        spans = bind(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), build_spans_if_any)


def with_context(text: Column, spans: Column) -> Column:
    """Add up to ``CONTEXT_CHARS`` characters ``before`` and ``after`` each span. Context may overlap other spans."""

    def add_context(span: Column, utf32: Column) -> Column:
        before = _slice_utf32(
            utf32, greatest(span["start"] - CONTEXT_CHARS, lit(0)), span["start"]
        )
        after = _slice_utf32(utf32, span["end"], span["end"] + CONTEXT_CHARS)
        return span.withField("before", before).withField("after", after)

    def add_context_if_any(bound_spans: Column) -> Column:
        enriched = bind(
            encode(text, "UTF-32"),
            lambda utf32: transform(bound_spans, lambda span: add_context(span, utf32)),
        )
        return when(size(bound_spans) > 0, enriched).otherwise(array())

    return bind(spans, add_context_if_any)


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span and return the rest sorted by position."""

    def compare(a: Column, b: Column) -> Column:
        return when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
            b["end"] - a["end"]
        )

    def keep_outermost(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["end"] > coalesce(get(max_ends, i - 1), lit(0)),
            )

        return bind(
            prefix_scan(sorted_spans["end"], lambda a, b: greatest(a, b)), filter_spans
        )

    return bind(array_sort(spans, compare), keep_outermost)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Overlapping spans are merged and use the first span's replacement."""

    def rebuild_text(sorted_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(
                _slice_utf32(utf32, prev_end, span["start"]), span["replacement"]
            )
            return when(span["start"] >= prev_end, segment)

        suffix = _slice_utf32(utf32, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def replace_if_any(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], lambda a, b: greatest(a, b))
        rebuilt = bind(
            max_ends,
            lambda ends: bind(
                encode(text, "UTF-32"),
                lambda utf32: rebuild_text(sorted_spans, ends, utf32),
            ),
        )
        return when(size(sorted_spans) > 0, rebuilt).otherwise(text)

    def to_sortable_struct(span: Column, i: Column) -> Column:
        return struct_of(
            start=span["start"],
            listed=i,
            end=span["end"],
            replacement=span["replacement"],
        )

    return bind(sort_array(transform(spans, to_sortable_struct)), replace_if_any)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes. The fixed width allows direct indexing, whereas UTF-8 needs a scan."""
    byte_slice = substring(utf32, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(_UTF32_ORDER_MARK), byte_slice), "UTF-32")
