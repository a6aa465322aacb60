"""Set similarity join using MinHash LSH for candidate pairs, then exact Jaccard verification."""

from collections.abc import Sequence
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.values import set_fingerprint
from tunelake.operators.joins import lookup_join
from tunelake.operators.skew import repartition_for_fanout
from tunelake.workspace import materialize

_HASHES_PER_BAND = 4
_ITEMS_PER_CHUNK = 1_000


def find_similar_sets(
    members: DataFrame,
    owner_col: str,
    item_cols: Sequence[str],
    threshold: float = 0.5,
    least_size: int = 1,
    false_negative_rate: float = 0.005,
) -> DataFrame:
    """Find owner pairs `a` < `b` whose sets have a Jaccard similarity of at least `threshold`.

    The returned `jaccard` and `shared` item count are exact. A pair right at the threshold is
    missed with probability `false_negative_rate`, more similar pairs far less often, and identical
    sets never. No set is collected into a single row, and identical sets are searched only once,
    using their smallest owner as the representative.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    members = materialize(
        members.select(F.col(owner_col).alias("owner"), *item_cols).distinct()
    )
    sets = materialize(
        members.groupBy("owner")
        .agg(
            F.count("*").alias("size"), set_fingerprint(*item_cols).alias("fingerprint")
        )
        .filter(F.col("size") >= least_size)
    )
    representatives = sets.groupBy("fingerprint", "size").agg(
        F.min("owner").alias("leader")
    )
    owners = materialize(
        lookup_join(sets, representatives, ["fingerprint", "size"]).drop("fingerprint")
    )
    sizes = owners.filter("owner = leader").drop("leader")

    bands = ceil(log(false_negative_rate) / log(1 - threshold**_HASHES_PER_BAND))
    buckets = materialize(
        _compute_lsh_buckets(lookup_join(members, sizes, ["owner"]), item_cols, bands)
    )
    similar = _verify_candidates(
        materialize(_find_candidate_pairs(buckets, threshold)),
        members,
        item_cols,
        threshold,
    )
    duplicate_sets = (
        owners.filter("owner != leader").select("leader", "size").distinct()
    )
    identical = duplicate_sets.select("leader", "leader", "size", F.lit(1.0)).toDF(
        *similar.columns
    )
    return _expand_to_owner_pairs(similar.union(identical), owners)


def _compute_lsh_buckets(
    members: DataFrame, item_cols: Sequence[str], bands: int
) -> DataFrame:
    # Co-locate each chunk's items so that their MinHashes are pre-aggregated before the shuffle.
    chunk = F.pmod("hash", F.ceil(F.col("size") / _ITEMS_PER_CHUNK))
    minhashes = (
        F.min(F.xxhash64("hash", "band", F.lit(row))) for row in range(_HASHES_PER_BAND)
    )
    return (
        repartition_for_fanout(
            members.select("owner", "size", F.xxhash64(*item_cols).alias("hash")),
            "owner",
            chunk,
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(bands))))
        .groupBy("owner", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def _find_candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Pair sets that share a bucket and pass the size ratio filter, with the smaller set as `a`."""
    a = buckets.toDF("a", "a_size", "bucket")
    b = buckets.toDF("b", "b_size", "bucket")
    is_ordered = F.struct("a_size", "a") < F.struct("b_size", "b")
    is_similar_size = F.col("a_size") / F.col("b_size") >= threshold
    return (
        lookup_join(a, b, ["bucket"])
        .filter(is_ordered & is_similar_size)
        .drop("bucket")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame,
    members: DataFrame,
    item_cols: Sequence[str],
    threshold: float,
) -> DataFrame:
    a_items = lookup_join(members.withColumnRenamed("owner", "a"), candidates, ["a"])
    intersection = a_items.join(
        members.withColumnRenamed("owner", "b"), ["b", *item_cols], "semi"
    )
    jaccard = F.col("count") / (F.col("a_size") + F.col("b_size") - F.col("count"))
    verified = (
        intersection.groupBy("a", "b", "a_size", "b_size")
        .count()
        .filter(jaccard >= threshold)
    )
    return verified.select(
        "a", "b", F.col("count").alias("shared"), jaccard.alias("jaccard")
    )


def _expand_to_owner_pairs(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        owner_mapping = owners.select("leader", "owner").toDF(side, f"{side}_owner")
        pairs = lookup_join(owner_mapping, pairs, [side])
    return pairs.filter("a != b OR a_owner < b_owner").select(
        F.least("a_owner", "b_owner").alias("a"),
        F.greatest("a_owner", "b_owner").alias("b"),
        "shared",
        "jaccard",
    )
