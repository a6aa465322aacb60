"""Near-duplicate detection with MinHash LSH and star-shaped candidate graphs.

Documents with identical shingle sets collapse into one node. Nodes that match in a band share a
bucket. Instead of generating all pairs, each bucket generates a star: an edge from each member to
the smallest node, its center. The members' full shingle sets are shuffled to the center's task,
which verifies the links (`stars.py`), including those between members that are similar to each
other but not to the center.

A star too large for one task is partitioned into blocks, with the center replicated to each, which
resolves a cluster of near duplicates of any size. Only unmatched nodes, those left outside the
star's main component, are then compared against the other blocks, unless they share too few
shingles to be linked at all. No link within a bucket is lost, and buckets formed only by shared
boilerplate have a cost linear in their size.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm import minhash, stars
from tunelake.llm.rows import KEY_SCHEMA, bytes_or_empty, deduplicate_selected, row_key
from tunelake.operators.components import connected_components
from tunelake.operators.joins import lookup_join
from tunelake.operators.skew import repartition_for_fanout
from tunelake.workspace import Scratch, materialize, scratch, tidy

# Approximate number of nodes per block. Long documents count once per 1,000 shingles.
_BLOCK_NODES = 1_000
_LINKS_PER_TASK = 1_000_000


def near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    bands: int = 50,
    rows: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Text is tokenized on ASCII whitespace, and A to Z are lowercased. Documents are linked if their
    sets of `shingle`-word shingles have a Jaccard similarity of at least `threshold`.
    `component_id` is the smallest id in the connected component; `kept` flags rows with that id.

    A text with fewer than `shingle` words is a single shingle. Texts that are null or have no
    words are never linked. `component_id` is null only if all ids in the component are null. With
    the default bands, the false negative rate is 8 per million for pairs at similarity 0.8, and
    4 per billion at 0.85.
    """
    options = (shingle, threshold, bands, rows, id_column, text_column)
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _find_components(docs, *options).select(
        "doc_id", "n_shingles", "component_id", is_representative
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    bands: int = 50,
    rows: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one unchanged row per `near_duplicates` component, choosing the smallest id."""
    components = _find_components(
        docs, shingle, threshold, bands, rows, id_column, text_column
    )
    return deduplicate_selected(
        docs, row_key(id_column, text_column), components.filter("key = leader_key")
    )


@tidy
def _find_components(
    docs: DataFrame,
    shingle: int,
    threshold: float,
    bands: int,
    rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if not 0 < threshold <= 1 or min(shingle, bands, rows) < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and shingle, bands and rows positive"
        )
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        row_key(id_column, text_column).alias("key"),
        bytes_or_empty(text_column).alias("text"),
    )
    sketches = texts.mapInArrow(
        partial(minhash.sketch, shingle=shingle, bands=bands, rows=rows),
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {KEY_SCHEMA}, "
        "digest struct<high: long, low: long>, n_shingles long, buckets array<long>",
    )
    with scratch(docs.sparkSession) as workspace:
        sketches = workspace.keep(sketches)
        representative = F.min(
            F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key")
        )
        nodes = workspace.keep(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(representative.alias("leader"), F.first("buckets").alias("buckets"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidate_sets = workspace.keep(
            _build_candidate_sets(nodes, texts, shingle, workspace)
        )
        roots = _link_similar_sets(
            candidate_sets, Fraction(threshold).limit_denominator(10**6), workspace
        )

        nodes_with_roots = workspace.keep(_with_roots(nodes.drop("buckets"), roots))
        representatives = nodes_with_roots.groupBy("root").agg(
            F.min("leader").alias("leader")
        )
        component_lookup = lookup_join(
            nodes_with_roots.select("digest", "root"), representatives, ["root"]
        )
        doc_components = lookup_join(
            sketches.drop("buckets"), component_lookup, ["digest"], "left"
        )
        return materialize(
            doc_components.select(
                "doc_id",
                "key",
                "n_shingles",
                F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
                F.coalesce("leader.key", "key").alias("leader_key"),
            )
        )


def _build_candidate_sets(
    nodes: DataFrame, texts: DataFrame, shingle: int, workspace: Scratch
) -> DataFrame:
    """Return each `node` that shares a bucket, with its star `centers` and full `shingles` set."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("center"), F.count("*").alias("n")
    )
    candidate_nodes = (
        lookup_join(
            members, workspace.keep(buckets.filter("n > 1").drop("n")), ["bucket"]
        )
        .groupBy("node")
        .agg(F.collect_set("center").alias("centers"))
        .join(nodes.select("node", "leader.key"), "node")
    )
    candidate_texts = (
        texts.join(candidate_nodes, "key")
        .dropDuplicates(["key"])
        .select("node", "centers", "text")
    )
    candidate_sets = candidate_texts.mapInArrow(
        partial(minhash.spell_out, shingle=shingle),
        "node long, centers array<long>, shingles array<long>",
    )
    return candidate_sets.withColumn("weight", F.ceil(F.size("shingles") / 1000))


def _link_similar_sets(
    candidate_sets: DataFrame, threshold: Fraction, workspace: Scratch
) -> DataFrame:
    """Link similar candidates and return the component `root` of each linked `node`."""

    def verify_links(members: DataFrame, block_ids: Column) -> DataFrame:
        partitioned = repartition_for_fanout(
            members.withColumn("block", F.explode(block_ids)), "block"
        )
        sorted_members = partitioned.sortWithinPartitions("block", "node").select(
            "block", "root", "shingles"
        )
        kernel = partial(stars.link_blocks, threshold=threshold)
        return sorted_members.mapInArrow(kernel, "node long, root long")

    members = _explode_centers(candidate_sets).withColumn("root", F.col("node"))
    star_sizes = members.groupBy("center").agg(
        _block_count(F.sum("weight")).alias("blocks")
    )
    large_stars, metrics = workspace.measure(
        star_sizes.filter("blocks > 1"), stars=F.count("*")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_indices = F.when(
        F.col("node") == F.col("center"), _index_sequence(num_blocks)
    ).otherwise(_own(num_blocks))
    block_ids = F.transform(block_indices, lambda index: F.xxhash64("center", index))
    roots = _resolve_roots(
        verify_links(lookup_join(members, large_stars, ["center"], "left"), block_ids),
        workspace,
    )
    if not metrics["stars"]:
        return roots

    large_star_sets = (
        lookup_join(members, large_stars, ["center"], "semi")
        .groupBy("node")
        .agg(F.collect_list("center").alias("centers"))
        .join(candidate_sets.drop("centers"), "node")
    )
    eligible_members = _explode_centers(
        workspace.keep(
            _prune_candidate_sets(
                workspace.keep(_with_roots(large_star_sets, roots)), threshold
            )
        )
    )
    return _resolve_roots(
        roots.union(verify_links(*_plan_unmatched_comparisons(eligible_members))),
        workspace,
    )


def _plan_unmatched_comparisons(members: DataFrame) -> tuple[DataFrame, Column]:
    """Return the members of stars that have unmatched nodes, and a column of their block ids.

    Each unmatched node shares at least one block with every other member of its star.
    """
    components = members.groupBy("center", "root").agg(F.sum("weight").alias("weight"))
    plans = components.groupBy("center").agg(
        F.max_by("root", F.struct("weight", "root")).alias("main"),
        _block_count(F.sum("weight")).alias("blocks"),
        _block_count(F.sum("weight") - F.max("weight")).alias("parties"),
    )

    def build_block_ids(block_indices: Column, group_indices: Column) -> Column:
        def pair_with_groups(block: Column) -> Column:
            return F.transform(
                group_indices, lambda group: F.xxhash64("center", block, group)
            )

        return F.flatten(F.transform(block_indices, pair_with_groups))

    num_blocks = F.col("blocks")
    num_groups = F.col("parties")
    member_block_ids = build_block_ids(_own(num_blocks), _index_sequence(num_groups))
    probe_block_ids = build_block_ids(_index_sequence(num_blocks), _own(num_groups))
    is_unmatched = F.col("root") != F.col("main")
    block_ids = F.when(
        is_unmatched, F.array_union(member_block_ids, probe_block_ids)
    ).otherwise(member_block_ids)
    return lookup_join(members, plans.filter("parties > 0"), ["center"]), block_ids


def _prune_candidate_sets(candidate_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep only the sets that share enough shingles with other components.

    A link requires an overlap of at least `threshold` times each set's size, so none are lost.
    """
    node_shingles = candidate_sets.select(
        "node", "root", F.explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("root") != F.max("root")).alias("shared")
    )
    shared_counts = (
        lookup_join(node_shingles, shingle_flags.filter("shared"), ["shingle"], "semi")
        .groupBy("node")
        .count()
    )
    scaled_min_overlap = F.size("shingles").cast("long") * threshold.numerator
    return candidate_sets.join(shared_counts, "node").filter(
        F.col("count") * threshold.denominator >= scaled_min_overlap
    )


def _resolve_roots(links: DataFrame, workspace: Scratch) -> DataFrame:
    """Compute components over a bounded number of links per task, then merge them across tasks."""
    links, metrics = workspace.measure(links, links=F.count("*"))
    num_tasks = metrics["links"] // _LINKS_PER_TASK + 1
    forests = workspace.keep(
        links.repartition(num_tasks).mapInArrow(stars.flatten_links, links.schema)
    )
    return forests if num_tasks == 1 else connected_components(forests)


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _explode_centers(candidate_sets: DataFrame) -> DataFrame:
    return candidate_sets.withColumn("center", F.explode("centers")).drop("centers")


def _block_count(weight: Column) -> Column:
    return F.ceil(weight / _BLOCK_NODES)


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _own(count: Column) -> Column:
    return F.array(F.pmod(F.xxhash64("center", "node"), count))
