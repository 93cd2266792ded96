"""Column expressions shared by the text operators. All of them run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.arrays import bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def find_all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all leftmost, non-overlapping matches of a regex pattern."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the text of each span, a struct of ``start`` and exclusive ``end`` in code points.

    Slicing a fixed-width UTF-32 copy avoids rescanning the text from the start for every span.
    """

    def slice_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substr(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
        return F.decode(F.concat(F.lit(_UTF32_BOM), span_bytes), "UTF-32")

    return bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: slice_span(utf32, s)),
    )


def content_hash(row: Column | str) -> Column:
    """Hash a struct with fields of any type, for use as a tie-breaker independent of row order."""
    return F.xxhash64(F.to_json(row))
