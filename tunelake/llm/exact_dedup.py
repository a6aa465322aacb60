"""Sort-based exact deduplication.

Rows are range-partitioned on their normalized bytes using sampled boundaries. Spark's external sort
makes equal texts adjacent, and each text is compared in full with the previous one. The id is part
of the partition key, so a large duplicate group is spread across many partitions. Only the first
and last run of a partition can cross a boundary; those are merged afterwards, again on full bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.rows import deduplicate_selected, row_key, text_or_empty
from tunelake.workspace import materialize, scratch

Normalizer = Callable[[Column], Column]

# Range boundaries are computed on the driver, so they hold only this many bytes plus a digest.
_SPLITTER_BYTES = 32


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts are duplicates."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Normalize text by lowercasing it and collapsing and trimming whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = unchanged,
    keep: Literal["smallest", "largest"] = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Rows are grouped by normalized text, with null treated as empty. Exactly one row per group is
    kept, even if that row is repeated: the one with the smallest or largest id, according to
    `keep`. A null id is chosen only if all ids in the group are null.
    """
    return _find_duplicate_groups(docs, normalize, keep, id_column, text_column).drop(
        "key"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = unchanged,
    keep: Literal["smallest", "largest"] = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `exact_duplicates` keeps, unchanged and with all their columns."""
    annotated = _find_duplicate_groups(docs, normalize, keep, id_column, text_column)
    return deduplicate_selected(
        docs, row_key(id_column, text_column), annotated.filter("kept")
    )


def _find_duplicate_groups(
    docs: DataFrame, normalize: Normalizer, keep: str, id_column: str, text_column: str
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep the 'smallest' or the 'largest' id, not {keep!r}")
    id_order = (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )
    contents = docs.select(
        F.col(id_column).alias("doc_id"),
        row_key(id_column, text_column).alias("key"),
        normalize(text_or_empty(text_column)).cast("binary").alias("content"),
    ).withColumns(
        {
            "head": F.substring("content", 1, _SPLITTER_BYTES),
            "text_sha256": F.sha2("content", 256),
        }
    )
    # `place` increases monotonically within and across partitions.
    sorted_rows = (
        contents.repartitionByRange("head", "text_sha256", id_order)
        .sortWithinPartitions("head", "text_sha256", "content", id_order, "key")
        .select("doc_id", "key", "text_sha256", "content")
        .withColumn("place", F.monotonically_increasing_id())
    )
    schema = sorted_rows.withColumn("run", F.col("place")).schema.toNullable()

    with scratch(docs.sparkSession) as workspace:
        rows = workspace.keep(sorted_rows.mapInArrow(_mark_runs, schema))
        boundary_runs = (
            rows.filter(F.col("content").isNotNull())
            .select("run", "content")
            .distinct()
        )
        first_runs = boundary_runs.groupBy("content").agg(
            F.min("run").alias("first_run")
        )
        run_mapping = boundary_runs.join(first_runs, "content").drop("content")
        runs = (
            rows.groupBy("run")
            .agg(
                F.count("*").alias("size"), F.min_by("doc_id", "place").alias("leader")
            )
            .join(run_mapping, "run", "left")
            .withColumn("first_run", F.coalesce("first_run", "run"))
        )
        groups = runs.groupBy("first_run").agg(
            F.min_by("leader", "run").alias("keep_id"),
            F.sum("size").alias("group_size"),
        )
        annotated = rows.join(runs.join(groups, "first_run"), "run")
        is_kept = (F.col("place") == F.col("first_run")).alias("kept")
        return materialize(
            annotated.select(
                "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "key"
            )
        )


def _mark_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `run` to a sorted partition: the `place` of the first row in each run of equal texts.

    `content` is set to null except in the first and last row of the partition.
    """
    last_content, last_run = None, 0
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        content = batch["content"]
        previous_content = pa.concat_arrays(
            [pa.array([last_content], content.type), content[:-1]]
        )
        is_run_start = pc.not_equal(content, previous_content).fill_null(True)
        runs = np.maximum.accumulate(
            pc.if_else(is_run_start, batch["place"], last_run).to_numpy()
        )
        is_boundary = np.zeros(len(batch), bool)
        is_boundary[0] = last_content is None
        is_boundary[-1] |= next_batch is None
        last_content = content[-1].as_py()
        last_run = runs[-1]
        columns = dict(zip(batch.schema.names, batch.columns))
        yield pa.record_batch(
            columns | {"content": pc.if_else(is_boundary, content, None), "run": runs}
        )
