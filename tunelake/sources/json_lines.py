"""Strict, typed parsing of JSON log lines."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tunelake.functions.text import is_blank
from tunelake.functions.time import is_valid_time
from tunelake.functions.values import finite_or_null
from tunelake.kinds import KIND_NAMES, KINDS, EventKind, event_kind
from tunelake.schemas import BOOLEAN, DOUBLE, EVENT_FIELDS, TEXT, schema_of

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sentinel field name, randomized so that input lines cannot spoof it.
_END_MARKER = f"end_{uuid4().hex}"
# Matches the opening quote of a JSON string starting with `[` or `{`, literal or Unicode-escaped.
_QUOTED_BRACKET = r'"(?=[\[{]|\\u00[57][bB])'


def _parse_with_end_marker(line_col: str, schema: StructType) -> Column:
    """Parse each line as the JSON array `[<line>,<end marker>]`.

    `from_json` ignores content after the first JSON value. Inside an array, trailing content either
    fails to parse or shifts the marker, so a single pass both validates and parses the line.
    """
    schema_with_marker = StructType([*schema, StructField(_END_MARKER, BOOLEAN)])
    wrapped_json = F.concat(F.lit("["), line_col, F.lit(f',{{"{_END_MARKER}":true}}]'))
    return F.from_json(wrapped_json, ArrayType(schema_with_marker), STRICT_JSON)


def _is_single_object(bracketed: Column) -> Column:
    return (
        F.get(bracketed, 0).isNotNull() & F.get(bracketed, 1)[_END_MARKER].isNotNull()
    )


def is_json_object(line_col: str = "line") -> Column:
    """Return a boolean column that is true where the line is exactly one JSON object."""
    return F.exists(
        F.array(_parse_with_end_marker(line_col, StructType())), _is_single_object
    )


def _nullify_invalid(field: StructField) -> Column:
    """Nullify invalid values Spark accepts: numeric overflows and nested JSON coerced to strings."""
    name = field.name
    if field.dataType == TEXT:
        # Reparse the line only in the rare case that the value starts with a bracket. Inserting a
        # space after the opening quote distinguishes actual strings from nested objects and arrays.
        value = F.col(name)
        padded_line = F.regexp_replace("line", _QUOTED_BRACKET, '" ')
        reparsed_value = F.from_json(padded_line, StructType([field]), STRICT_JSON)[
            name
        ]
        starts_with_bracket = value.startswith("{") | value.startswith("[")
        return F.when(~starts_with_bracket | reparsed_value.startswith(" "), value)
    return finite_or_null(F.col(name)) if field.dataType == DOUBLE else F.col(name)


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the top-level fields of each `line` as columns, skipping blank lines.

    Missing values and type mismatches become null. If a line is not exactly one JSON object, all
    of its fields are null. Fields are extracted with a generator to block predicate pushdown,
    which would make downstream filters parse the line again.
    """
    parsed_df = lines_df.filter(~is_blank("line")).withColumn(
        "_json", _parse_with_end_marker("line", schema)
    )
    record_array = F.when(_is_single_object(F.col("_json")), F.array(F.get("_json", 0)))
    flattened_df = parsed_df.select(*lines_df.columns, F.inline_outer(record_array))
    return flattened_df.select(
        *lines_df.columns,
        *(_nullify_invalid(field).alias(field.name) for field in schema),
    )


def parse_events(lines_df: DataFrame, kind: str | EventKind) -> DataFrame:
    """Parse log lines of one kind into typed events, setting invalid `ts` timestamps to null."""
    events_df = parse_lines(lines_df, schema_of(*event_kind(kind).fields, "tag")).drop(
        "line"
    )
    return events_df.withColumn("ts", F.when(is_valid_time(), F.col("ts")))


def parse_all_events(lines_df: DataFrame) -> DataFrame:
    """Parse lines of all four kinds in one pass; fields outside a `kind`'s schema are null."""
    events_df = parse_lines(
        lines_df.filter(F.col("kind").isin(*KIND_NAMES)), schema_of(*EVENT_FIELDS)
    )
    kind_specific_columns = {
        field: F.when(F.col("kind").isin(kinds_with_field), F.col(field))
        for field in EVENT_FIELDS
        if (
            kinds_with_field := [
                kind.name for kind in KINDS if field in kind.own_fields
            ]
        )
    }
    return events_df.withColumns(kind_specific_columns).drop("line")
