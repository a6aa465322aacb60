"""Document keys and helpers for computing annotations apart from the text and joining them back."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# DDL schema fragment for the column produced by `row_key`.
KEY_SCHEMA = "key struct<high: long, low: long>"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def bytes_or_empty(name: str) -> Column:
    """Encode a text column as UTF-8, replacing null with empty bytes."""
    return text_or_empty(name).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Hash the id and text into a non-null 128-bit key, shared only by duplicate rows."""
    high, low = (
        F.xxhash64(F.lit(seed), id_column, text_or_empty(text_column))
        for seed in (0, 1)
    )
    return F.struct(high.alias("high"), low.alias("low"))


def unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_annotations(
    docs: DataFrame, key: Column, annotations: DataFrame, **defaults: Column
) -> DataFrame:
    """Left join `annotations`, which must have at most one row per `key`, onto the documents."""
    key_column = unused_column_name(docs, "key")
    struct_column = unused_column_name(docs, "facts")
    names = annotations.drop("key").columns
    packed = annotations.select(
        F.col("key").alias(key_column), F.struct(*names).alias(struct_column)
    )
    new_columns = {
        name: F.coalesce(F.col(struct_column)[name], defaults.get(name, F.lit(None)))
        for name in names
    }
    return (
        docs.withColumn(key_column, key)
        .join(packed, key_column, "left")
        .withColumns(new_columns)
        .drop(key_column, struct_column)
    )


def deduplicate_selected(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one document per `key` in `selected_keys`, deduplicating deterministically."""
    key_column = unused_column_name(docs, "key")
    rank_column = unused_column_name(docs, "place")
    selected_docs = docs.withColumn(key_column, key).join(
        selected_keys.select(F.col("key").alias(key_column)), key_column, "semi"
    )
    window = Window.partitionBy(key_column).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    ranked = selected_docs.withColumn(rank_column, F.row_number().over(window))
    return ranked.filter(F.col(rank_column) == 1).drop(key_column, rank_column)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (key, start, end) rows into a sorted `spans` array per key."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_run_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    run_start = F.max("opening").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        spans.withColumn("opening", new_run_start)
        .select("key", run_start.alias("start"), "end")
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of non-overlapping spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
