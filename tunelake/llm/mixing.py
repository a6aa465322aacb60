"""Mix data sources to target weights using capped water-filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.rows import unused_column_name, text_or_empty
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import rank_all
from tunelake.operators.sequences import with_running_aggregate
from tunelake.sources.sizes import shuffle_partitions
from tunelake.workspace import Scratch, materialize, scratch


def word_count(text_column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(text_column), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    ranked = rank_all(sources, [], [F.asc_nulls_last("source")])
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add `source_size`, the source's `target` and the document's `repeats` to every row.

    The total budget is `share` times the sum of all sizes, allocated in proportion to the `weight`
    of each `source` in `weights`. Each target is capped at `max_epochs` times its source's size.
    The excess is redistributed to the other sources by weight, so the mix falls short of the
    budget only when all sources are capped.

    Each document is repeated once per full epoch of its source. The remainder of the target is
    filled by sampling documents in seeded hash order while they fit, then adding the one that
    best closes the gap. A source therefore misses its target by at most half a document.

    A null source is treated as its own source. Sources without a positive weight get a target of
    0, and duplicate weight entries are summed. A null size counts as 0. Rows with the same source
    and id have the same hash and are sampled together.
    """
    source_key = F.struct(F.col(source_column).alias("name"))
    sample_hash = F.xxhash64(F.lit(seed), id_column)
    doc_sizes = docs.select(
        source_key.alias("source"),
        sample_hash.alias("draw"),
        F.greatest(size, F.lit(0)).alias("size"),
    )
    source_weights = weights.groupBy(
        F.struct(F.col("source").alias("name")).alias("source")
    ).agg(F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight"))
    with scratch(docs.sparkSession) as workspace:
        doc_sizes = workspace.keep(doc_sizes)
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = workspace.keep(
            source_sizes.join(source_weights, "source", "left").fillna({"weight": 0.0})
        )
        full_epochs = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        )
        targets = _allocate_source_targets(sources, share, max_epochs).withColumn(
            "epochs", full_epochs
        )
        cutoffs = _compute_fractional_epoch_cutoffs(doc_sizes, targets, workspace)
        plan = materialize(targets.join(cutoffs, "source", "left"))

    join_key = unused_column_name(docs, "source")
    plan_column = unused_column_name(docs, "plan")
    plan_lookup = plan.select(
        F.col("source").alias(join_key), F.struct("*").alias(plan_column)
    )
    source_plan = F.col(plan_column)
    extra_repeat = F.when(
        (sample_hash <= source_plan["last_draw"])
        | (sample_hash == source_plan["closing_draw"]),
        1,
    ).otherwise(0)
    new_columns = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "repeats": source_plan["epochs"] + extra_repeat,
    }
    docs_with_plan = lookup_join(
        docs.withColumn(join_key, source_key), plan_lookup, [join_key], "left"
    )
    return docs_with_plan.withColumns(new_columns).drop(join_key, plan_column)


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    **options,
) -> DataFrame:
    """Repeat each row as many times as `plan_mix` specifies, adding a 1-based `epoch` column."""
    packed = docs.select(F.struct("*"), id_column, source_column, size)
    packed = packed.toDF("row", "doc_id", "source", "size")
    sampled = plan_mix(packed, weights, F.col("size"), **options).filter("repeats > 0")
    epoch_column = unused_column_name(docs, "epoch")
    epochs = F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))).alias(
        epoch_column
    )
    return (
        sampled.select("row.*", epochs)
        .withColumn("epoch", F.col(epoch_column))
        .drop(epoch_column)
    )


def _allocate_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` size using water-filling.

    The level (size per unit of weight) is raised until no additional source reaches its cap.
    """
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(weight * level, capacity))
        level = next_level


def _compute_fractional_epoch_cutoffs(
    doc_sizes: DataFrame, targets: DataFrame, workspace: Scratch
) -> DataFrame:
    """Compute the sampling cutoffs for each source's fractional epoch.

    `last_draw` is the largest sample hash whose cumulative size fits the remainder of the target.
    `closing_draw` is the hash of the additional document that best closes the remaining gap.
    """
    sizes_by_hash = doc_sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    # Split by hash range so that even the largest source is distributed across all tasks.
    hash_range = F.shiftright(
        "draw", 64 - shuffle_partitions(doc_sizes.sparkSession).bit_length()
    )
    running_totals = with_running_aggregate(
        sizes_by_hash, ["source"], ["draw"], hash_range, F.sum, "size", "so_far"
    )
    remainders = targets.selectExpr(
        "source", "target - epochs * source_size AS rest"
    ).filter("rest > 0")
    candidates = workspace.keep(
        lookup_join(running_totals, remainders, ["source"], keys_from=doc_sizes)
    )

    within_budget = F.col("so_far") <= F.col("rest")
    gap_error = F.abs(F.col("size") - F.col("gap"))
    cutoffs = candidates.groupBy("source").agg(
        F.max(F.when(within_budget, F.col("draw"))).alias("last_draw"),
        F.min(
            F.col("rest") - F.when(within_budget, F.col("so_far")).otherwise(0)
        ).alias("gap"),
    )
    cutoffs = workspace.keep(cutoffs)
    best_fits = (
        lookup_join(
            candidates.filter(~within_budget), cutoffs, ["source"], keys_from=doc_sizes
        )
        .filter(gap_error < F.col("gap"))
        .groupBy("source")
        .agg(F.min_by("draw", F.struct(gap_error, "draw")).alias("closing_draw"))
    )
    return cutoffs.join(best_fits, "source", "left")
