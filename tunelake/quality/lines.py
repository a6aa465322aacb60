"""Validation and profiling of raw log lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.text import is_blank
from tunelake.functions.time import MINUTE_MS, arrival_day
from tunelake.functions.values import all_not_null
from tunelake.kinds import KIND_NAMES
from tunelake.operators.joins import lookup_join
from tunelake.schemas import TEXT, schema_of
from tunelake.sources.json_lines import STRICT_JSON, is_json_object
from tunelake.sources.lake import Lake
from tunelake.sources.table import Table
from tunelake.workspace import cached, run_concurrently, materialize

TYPED_FIELDS = tuple(
    "sessionId registration itemInSession status duration lon lat success".split()
)
CLOCK_TOLERANCE_MS = 10 * MINUTE_MS

_JSON_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# Captures the part of each token to keep: a whole key, a string's quotes or a number's first digit.
_JSON_TOKEN = (
    rf'("{_JSON_STRING_BODY}"\s*+:)|("){_JSON_STRING_BODY}(")|([0-9])[0-9.eE+-]*+'
)


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add a `reason` column with the first failed validation check, or null for a valid line."""
    schema = schema_of("ts", *TYPED_FIELDS, _mistyped=TEXT)
    options = STRICT_JSON | {"columnNameOfCorruptRecord": "_mistyped"}
    parsed = lines.withColumn("_json", F.from_json("line", schema, options))
    ts = F.col("_json.ts")
    reason = (
        F.when(~F.col("kind").isin(*KIND_NAMES), "unknown_kind")
        .when(is_blank("line"), "blank")
        .when(~is_json_object(), "malformed")
        .when(ts.isNull(), "bad_ts")
        .when(all_not_null("_json._mistyped"), "wrong_type")
        .when(ts > F.col("received_ts") + CLOCK_TOLERANCE_MS, "clock_ahead")
    )
    return parsed.withColumn("reason", reason).drop("_json")


def get_quarantine_table(lake: Lake) -> Table:
    """Return the table of rejected log lines and their reasons, partitioned by arrival day."""
    schema = schema_of("line_id", "kind", "reason", "line", "arrival_day")
    return lake.table("quarantine/log_lines", schema, "arrival_day")


def validate_and_route_lines(lake: Lake, lines: DataFrame, batch_id: str) -> None:
    """Idempotently append a batch's valid lines to bronze and its invalid lines to quarantine."""
    with cached(
        with_rejection_reason(lines).withColumn("arrival_day", arrival_day())
    ) as validated:
        is_valid = F.isnull("reason")
        routes = [
            (lake.bronze(kind), is_valid & (F.col("kind") == kind))
            for kind in KIND_NAMES
        ]
        routes.append((get_quarantine_table(lake), ~is_valid))

        def write_route(route: tuple[Table, Column]) -> None:
            table, condition = route
            table.append_once(validated.filter(condition), batch_id)

        run_concurrently(lake.spark, write_route, routes)


def _json_type(value: Column) -> Column:
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == "", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _deduplicate_json_keys(fields: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last occurrence of each key."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile each log's top-level fields: JSON types, frequency, and first and last day seen."""
    # Stripping the values reduces most lines to a few distinct shapes, so only those are exploded.
    shape = F.regexp_replace("line", _JSON_TOKEN, "$1$2$3$4").alias("shape")
    shapes = (
        lines.filter(is_json_object())
        .groupBy("kind", shape)
        .agg(
            F.count("*").alias("lines"),
            F.min(arrival_day()).alias("first_day"),
            F.max(arrival_day()).alias("last_day"),
        )
        .withColumn("fields", F.from_json("shape", "map<string,string>"))
    )
    exploded_fields = F.posexplode_outer(_deduplicate_json_keys(F.col("fields"))).alias(
        "index", "entry"
    )
    json_type = _json_type(F.col("entry.value")).alias("json_type")
    counts = materialize(
        shapes.select("*", exploded_fields)
        .groupBy("kind", F.col("entry.key").alias("field"), json_type)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.when(F.col("index") > 0, 0).otherwise(F.col("lines"))).alias(
                "lines_begun"
            ),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    totals = counts.groupBy("kind").agg(F.sum("lines_begun").alias("lines"))
    return lookup_join(counts.filter(all_not_null("field")), totals, ["kind"]).select(
        "kind",
        "field",
        "json_type",
        "line_count",
        (F.col("line_count") / F.col("lines")).alias("share"),
        "first_day",
        "last_day",
    )
