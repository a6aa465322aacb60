"""Locate and redact regex matches using only Spark SQL expressions.

Offsets are 0-based code point indices, with exclusive ends. Spark uses Java's backtracking regex
engine, so patterns should repeat groups possessively and avoid retrying inside a run of characters
that has already failed to match.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indexing into UTF-8 requires a linear scan, so long texts are split into blocks of this length.
_BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.nvl(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        max_level = F.floor(F.log2(F.greatest(F.size(values), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_level), values, scan_step)

    return let(numbers, scan)


def find_matches(
    text: Column,
    pattern: str,
    validator: Callable[[Column], Column] | None = None,
    context: int = 0,
) -> Column:
    """Return the leftmost non-overlapping matches of `pattern` that pass `validator`.

    The pattern must never match the empty string. Each match is a struct of `start`, `end`,
    `value` and `around`. `around` contains up to `context` characters from each side of the match,
    which may include other matches.
    """

    def is_valid(value: Column) -> Column:
        return validator(value) if validator else F.lit(True)

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.lit("").alias("around"),
            )

        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        matches = F.transform(prefix_scan(strides, lambda a, b: a + b), build_match)
        valid_matches = F.filter(matches, lambda match: is_valid(match["value"]))
        return (
            let(
                _split_into_blocks(text),
                lambda blocks: add_context(valid_matches, blocks),
            )
            if context
            else valid_matches
        )

    def add_context(matches: Column, blocks: Column) -> Column:
        def with_context(match: Column) -> Column:
            start, end = match["start"], match["end"]
            before = _substring_from_blocks(
                blocks, F.greatest(start - context, F.lit(0)), start
            )
            after = _substring_from_blocks(blocks, end, end + context)
            return match.withField("around", F.concat_ws(" ", before, after))

        return F.transform(matches, with_context)

    def locate_matches(values: Column) -> Column:
        # Most texts have no valid match and can skip the second regex pass that finds the gaps.
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.exists(values, is_valid), matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a `[KIND]` placeholder. Null text stays null.

    Spans must have `kind`, `start` and `end` fields and be sorted by `start`. Overlapping spans
    are merged into one placeholder, which uses the kind of the first span.
    """

    def replace_spans(blocks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.nvl(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            prefix = _substring_from_blocks(blocks, previous_end, span["start"])
            return F.when(span["start"] >= previous_end, F.concat(prefix, placeholder))

        suffix = _substring_from_blocks(
            blocks, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], F.greatest)
    redacted = let(
        _split_into_blocks(text),
        lambda blocks: let(max_ends, lambda ends: replace_spans(blocks, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _split_into_blocks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the substring from `start` to `end`. The range may extend past the last block."""
    first_block, last_block = (
        (position / _BLOCK_CHARS).cast("int") for position in (start, end)
    )
    block_text = F.array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return F.substring(block_text, start - first_block * _BLOCK_CHARS + 1, end - start)
