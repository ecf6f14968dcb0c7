"""Spark SQL expressions for text spans. Offsets are zero-based code points, and ends are exclusive.

All expressions operate on a single row and run in near-linear time regardless of the match count.
"""

from airtally.functions.sql import let, literal

CONTEXT_CHARS = 40

_CHUNK_CHARS = 1024


def split_into_chunks(text: str, chunk_size: int) -> str:
    """Split text into fixed-size chunks in one pass; ``substring`` would rescan from the start for each."""
    return f"regexp_extract_all({text}, '(?s).{{1,{chunk_size}}}+', 0)"


def find_match_spans(text: str, pattern: str, prefilter: str = "true") -> str:
    """Find leftmost non-overlapping matches as structs of ``start``, ``end``, ``value`` and ``before``.

    ``before`` holds up to ``CONTEXT_CHARS`` preceding characters, stopping at the previous match.
    ``prefilter`` is a cheap predicate that must hold for any text with a match. The pattern must not
    match the empty string. Null text has no matches.
    """
    end_offsets = _prefix_scan(
        "transform(found, (one, i) -> length(gaps[i]) + length(one))", "{} + {}"
    )
    span_structs = (
        "transform(found, (one, i) -> struct(ends[i] - length(one) AS start, ends[i] AS end,"
        f" one AS value, substring(gaps[i], -{CONTEXT_CHARS}) AS before))"
    )
    spans_expr = let(
        "gaps",
        f"split({text}, {literal(pattern)})",
        let("ends", end_offsets, span_structs),
    )
    matches = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    return f"IF({prefilter}, {let('found', matches, f'IF(size(found) > 0, {spans_expr}, array())')}, array())"


def merge_spans(spans: str) -> str:
    """Merge overlapping or adjacent spans, sorted by start offset."""
    group_starts = "filter(transform(ordered, (span, i) -> i), i -> i = 0 OR ordered[i].start > get(reach, i - 1))"
    merged_spans = (
        "transform(opens, (i, k) -> struct(ordered[i].start AS start,"
        " reach[coalesce(get(opens, k + 1), size(reach)) - 1] AS end))"
    )
    return let(
        "ordered",
        f"sort_array(transform({spans}, span -> struct(span.start AS start, span.end AS end)))",
        let(
            "reach",
            _prefix_scan("ordered.end", "greatest({}, {})"),
            let("opens", group_starts, merged_spans),
        ),
    )


def redact_spans(text: str, spans: str, marker: str) -> str:
    """Merge the spans and replace each merged span in the text with ``marker``."""
    first_chunk, last_chunk = (
        f"int({offset} DIV {_CHUNK_CHARS})" for offset in ("low", "high")
    )
    segment_expr = (
        f"substring(array_join(slice(paged, {first_chunk} + 1, {last_chunk} - {first_chunk} + 1), ''),"
        f" low % {_CHUNK_CHARS} + 1, high - low)"
    )
    unredacted_segments = (
        f"zip_with(concat(array(0), cuts.end), concat(cuts.start, array(length({text}))),"
        f" (low, high) -> {segment_expr})"
    )
    redacted_text = let(
        "paged",
        split_into_chunks(text, _CHUNK_CHARS),
        f"array_join({unredacted_segments}, {literal(marker)})",
    )
    return f"IF(size({spans}) > 0, {let('cuts', merge_spans(spans), redacted_text)}, {text})"


def listed(spans: str) -> str:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def _prefix_scan(values: str, combine_template: str) -> str:
    """Compute an inclusive prefix scan by stride doubling, since each append would copy the whole array."""
    combine_expr = combine_template.format("own", "so_far[i - shiftleft(1, step)]")
    return let(
        "scanned",
        values,
        "aggregate(sequence(0, int(log2(size(scanned) + 1))), scanned, (so_far, step) ->"
        f" transform(so_far, (own, i) -> IF(i < shiftleft(1, step), own, {combine_expr})))",
    )
