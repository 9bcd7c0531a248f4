"""Column expressions that find and replace text spans in time linear in the text length.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.llm.columns import exclusive_scan, bind_once

CONTEXT_CHARS = 40
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, with `start`, `end`, `value`, and `before` and `after` context."""

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, index: Column, gap_starts: Column) -> Column:
            start = gap_starts[index] + F.length(gaps[index])
            return F.struct(
                start.alias("start"),
                (start + F.length(value)).alias("end"),
                value.alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return bind_once(
            exclusive_scan(segment_lengths, add),
            lambda starts: F.transform(
                values, lambda value, i: build_match(value, i, starts)
            ),
        )

    def locate_matches(values: Column) -> Column:
        return bind_once(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def max_preceding_end(spans: Column) -> Column:
    """For each span, return the maximum end of the preceding spans, or 0. `spans` must be sorted by start."""
    return exclusive_scan(spans["end"], F.greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span (sorted by start) in `text` with a `[KIND]` placeholder. Overlapping spans share one."""

    def redact(utf32: Column, prev_ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            # The decoder strips one leading byte order mark, so prepend one to preserve a BOM in the text itself.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def render_segment(span: Column, prev_end: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(decode_slice(prev_end, span["start"]), placeholder),
            )

        tail = decode_slice(F.array_max(spans["end"]), F.shiftright(F.length(utf32), 2))
        return F.concat(
            F.array_join(F.zip_with(spans, prev_ends, render_segment), ""), tail
        )

    # UTF-32 is fixed-width, so positions map directly to byte offsets. UTF-8 would rescan from the start for each slice.
    return bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: bind_once(
            max_preceding_end(spans), lambda prev_ends: redact(utf32, prev_ends)
        ),
    )
