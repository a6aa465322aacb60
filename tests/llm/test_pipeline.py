"""Test that each pipeline stage removes only the expected rows from a synthetic corpus."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import collect_by_id, documents, random_words, collect_records
from tunelake.llm.corpus import read_table
from tunelake.workspace import materialize


def write_corpus(
    folder, texts: list[str | None], toxic_ids: range, benchmark_text: str
) -> str:
    ids = pa.array(range(len(texts)), pa.int64())
    sources = pa.array(
        [("a", "b", None)[i % 3] for i in range(len(texts))], pa.string()
    )
    labels = pa.array([int(i in toxic_ids) for i in range(len(texts))], pa.int32())
    tables = {
        "documents": pa.table(
            {"doc_id": ids, "text": pa.array(texts, pa.string()), "source": sources}
        ),
        "labels": pa.table({"doc_id": ids, "toxic": labels})[:80],
        "benchmark": pa.table({"item_id": [1], "text": [benchmark_text]}),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = Random(12)
    texts = [
        " ".join(random_words(rng, 120, 400)) + " growl" * (60 <= i < 90)
        for i in range(91)
    ]
    benchmark_words = random_words(rng, 30)
    texts[90] = " ".join([texts[90], *benchmark_words[5:15]])
    texts += [texts[0], f"{texts[1]} again", None]
    folder = write_corpus(tmp_path, texts, range(60, 90), " ".join(benchmark_words))

    docs = read_table(spark, folder, "documents")
    expected_ids = set(range(len(texts)))
    *filters, (_, mix) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [range(60, 90), [91], [92], [90]], strict=True
    ):
        docs = materialize(stage(spark, docs, folder))
        expected_ids -= set(dropped_ids)
        assert set(collect_by_id(docs)) == expected_ids and docs.columns == [
            "doc_id",
            "text",
            "source",
        ], name

    mixed = collect_records(mix(spark, docs, folder))
    word_counts = {source: 0 for source in ("a", "b", None)}
    for row in mixed:
        word_counts[row["source"]] += len((row["text"] or "").split())
    assert all(
        abs(actual - expected) <= 60
        for actual, expected in zip(word_counts.values(), (4500, 1800, 900))
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], range(0), "item")).count()
        == 0
    )


def test_handles_edge_case_rows_and_preserves_conflicting_columns(spark, tmp_path):
    folder = write_corpus(tmp_path, ["calm"], range(0), "item")
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "twice"),
        (None, "a " * 200_000),
    ]
    extra_values = dict.fromkeys(
        ("toxic", "kept", "contaminated", "target", "repeats", "key"), "own"
    )
    extra_cols = {name: F.lit(value) for name, value in extra_values.items()}
    docs = documents(spark, rows).withColumns(
        extra_cols | {"source": F.lit(None).cast("string")}
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
    mixed = collect_by_id(docs)
    assert set(mixed) == {1, 3, None}
    assert all(
        row.items() >= (extra_values | {"epoch": 1}).items() for row in mixed.values()
    )
