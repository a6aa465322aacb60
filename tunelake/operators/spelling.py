"""Fuzzy join that finds all string pairs within a Levenshtein distance of two.

Two edits affect at most two segments of a string, leaving the prefix, middle and suffix around
them unchanged. Each reference string is hashed once per pair of omitted segments, and each query
string once per possible alignment. Only strings that share a hash (blocking key) are compared.
"""

import json
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators.joins import lookup_join
from tunelake.operators.skew import repartition_for_fanout
from tunelake.workspace import materialize

MAX_EDIT_DISTANCE = 2

_SEGMENTS = 8
# Up to this group size, direct comparison is cheaper than hashing the query string.
_SMALL_GROUP_THRESHOLD = 100

_OMITTED_SEGMENT_PAIRS = list(combinations(range(_SEGMENTS), 2))
# Each variant holds the two omitted segment indexes and the query's length delta in each.
_INDEX_VARIANTS = [(first, second, 0, 0) for first, second in _OMITTED_SEGMENT_PAIRS]
_QUERY_VARIANTS = [
    (*pair, *deltas)
    for pair in _OMITTED_SEGMENT_PAIRS
    for deltas in product((-1, 0, 1), repeat=2)
]


def find_fuzzy_matches(
    query_df: DataFrame, reference_df: DataFrame, join_key: str, text_col: str
) -> DataFrame:
    """Match rows with equal `join_key` values and `text_col` values within two edits.

    Returns the distinct `query_df` rows with each `match` from `reference_df` and its `distance`.
    """
    reference_df = reference_df.select(join_key, text_col)
    group_flags = reference_df.groupBy(join_key).agg(
        (F.count("*") > _SMALL_GROUP_THRESHOLD).alias("_crowded")
    )
    index = _add_blocking_keys(
        lookup_join(reference_df, group_flags, [join_key]), text_col, _INDEX_VARIANTS
    )
    probes = _add_blocking_keys(
        lookup_join(query_df, group_flags, [join_key]), text_col, _QUERY_VARIANTS
    )
    pairs = lookup_join(
        probes, index.withColumnRenamed(text_col, "match"), [join_key, "_hash"]
    )
    distance = F.levenshtein(text_col, "match", MAX_EDIT_DISTANCE).alias("distance")
    return (
        pairs.select(*query_df.columns, "match", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _add_blocking_keys(
    rows: DataFrame, text_col: str, variants: list[tuple[int, ...]]
) -> DataFrame:
    """Explode to one row per blocking key (`_hash`). Rows in small groups share a constant key.

    The result is materialized because Spark's size estimate would not account for the fan-out.
    """

    def hash_variant(variant: Column) -> Column:
        first, second, first_delta, second_delta = (variant[i] for i in range(4))
        delta = first_delta + second_delta

        def offset(segment: Column) -> Column:
            return F.floor((F.length(text_col) - delta) * segment / _SEGMENTS).cast(
                "int"
            )

        prefix = F.substring(text_col, 1, offset(first))
        middle = F.substring(
            text_col,
            offset(first + 1) + first_delta + 1,
            offset(second) - offset(first + 1),
        )
        suffix = F.substr(F.col(text_col), offset(second + 1) + delta + 1)
        return F.xxhash64(
            F.length(text_col) - delta, first, second, prefix, middle, suffix
        )

    variant_array = F.from_json(F.lit(json.dumps(variants)), "array<array<int>>")
    hashes = F.when(
        F.col("_crowded"), F.array_distinct(F.transform(variant_array, hash_variant))
    )
    blocking_key = F.explode(hashes.otherwise(F.lit([0])))
    hashed = (
        repartition_for_fanout(rows, *rows.columns)
        .withColumn("_hash", blocking_key)
        .drop("_crowded")
    )
    return materialize(hashed.hint("rebalance", text_col))
