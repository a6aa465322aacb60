"""Test water-filling allocation and seeded resampling against hand-computed targets."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, collect_records
from tests.support import collect_multiset, create_df, collect_tuples
from tunelake.llm.mixing import cyclic_weights, mix_documents, plan_mix, word_count

SIZED = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def targets(plan_df) -> dict:
    return dict(collect_tuples(plan_df.select("source", "target").distinct()))


def test_word_count_splits_on_ascii_whitespace_only(spark):
    docs = documents(spark, enumerate([None, "", " a\tb\x0bc ", "a\xa0b"]))
    assert dict(collect_tuples(docs.select("doc_id", word_count()))) == {
        0: 0,
        1: 0,
        2: 3,
        3: 1,
    }


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["", "B", "a", "￿", "😀", None]
    docs = create_df(
        spark, SIZED, [(i, source, 1) for i, source in enumerate(sources * 2)]
    )
    assert dict(collect_tuples(cyclic_weights(docs, (5, 2, 1)))) == dict(
        zip(sources, [5, 2, 1] * 2)
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(cluster):
    sizes = {"tiny": 10, "small": 100, "large": 500, None: 390, "blank": 0}
    rows = [(source, 1) for source, size in sizes.items() for _ in range(size)] + [
        ("blank", None)
    ]
    docs = create_df(cluster, SIZED, [(i, *row) for i, row in enumerate(rows)])
    weights = [
        ("tiny", 5),
        ("small", 2),
        ("large", 1),
        (None, 0.5),
        (None, 0.5),
        ("blank", 1),
    ]
    mix_args = docs, create_df(cluster, WEIGHTS, weights), F.col("size")
    expected = {"tiny": 30, "small": 300, "large": 335, None: 335}
    assert targets(plan_mix(*mix_args)) == pytest.approx(expected | {"blank": 0})
    mixed = collect_records(mix_documents(*mix_args))
    assert Counter(row["source"] for row in mixed) == expected
    assert len({(row["doc_id"], row["epoch"]) for row in mixed}) == len(mixed)


def test_mix_is_under_budget_only_when_all_weighted_sources_are_capped(spark):
    docs = create_df(
        spark, SIZED, [(1, "a", 10), (None, "a", 10), (2, "unweighted", 1000)]
    )
    plan_df = plan_mix(
        docs, create_df(spark, WEIGHTS, [("a", 1), ("absent", 9)]), F.col("size")
    )
    assert collect_multiset(plan_df.select("doc_id", "repeats")) == Counter(
        [(1, 3), (None, 3), (2, 0)]
    )


def test_source_totals_are_within_half_a_document_of_target(spark):
    rng = Random(8)
    rows = [
        (i, rng.choice("aaaabc"), int(rng.paretovariate(1.5) * 20)) for i in range(600)
    ]
    docs = create_df(spark, SIZED, rows)
    weights = create_df(spark, WEIGHTS, zip("abc", (1, 2, 1.5)))
    plan_df = plan_mix(docs, weights, F.col("size"))
    plan_rows = collect_records(plan_df)
    for source, target in targets(plan_df).items():
        source_rows = [row for row in plan_rows if row["source"] == source]
        total = sum(row["size"] * row["repeats"] for row in source_rows)
        assert abs(total - target) <= min(
            max(row["size"] for row in source_rows) / 2, 0.02 * target
        )
        assert len({row["repeats"] for row in source_rows}) <= 2
    assert collect_multiset(
        plan_mix(docs.repartition(7), weights, F.col("size"))
    ) == collect_multiset(plan_df)
    assert collect_multiset(
        plan_mix(docs, weights, F.col("size"), seed=1)
    ) != collect_multiset(plan_df)


def test_skewed_source_splitting_supports_arbitrary_extra_columns(cluster):
    docs = cluster.range(9_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', 'other') AS source",
        "map(1, 2) AS `odd.name`",
    )
    weights = create_df(cluster, WEIGHTS, [("hot", 1), ("other", 1)])
    mixed = mix_documents(docs, weights, F.lit(1))
    assert collect_multiset(mixed.select("source")) == {
        ("hot",): 4_500,
        ("other",): 4_500,
    }
