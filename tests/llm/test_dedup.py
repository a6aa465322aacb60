"""Test exact and near deduplication against brute-force reference implementations."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import collect_by_id, documents, random_words
from tests.support import collect_multiset
from tunelake.llm import minhash, near_dedup
from tunelake.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    fold_case_and_space,
)
from tunelake.llm.near_dedup import drop_near_duplicates, near_duplicates


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_duplicate_group_can_span_range_partitions(spark, keep, best):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    prefix = "the same first forty bytes in every text "
    texts = [prefix + ("hot" if i % 2 else str(i % 60)) for i in range(400)]
    actual = collect_by_id(
        exact_duplicates(documents(session, enumerate(texts)), keep=keep)
    )
    for i, text in enumerate(texts):
        group = [j for j, other in enumerate(texts) if other == text]
        expected = (best(group), len(group), i == best(group))
        assert (
            actual[i]["keep_id"],
            actual[i]["group_size"],
            actual[i]["kept"],
        ) == expected


def test_exact_dedup_keeps_one_row_per_group_with_nulls_and_duplicate_rows(spark):
    rows = [
        (2, None),
        (3, ""),
        (5, "a"),
        (5, "a"),
        (None, "a"),
        (None, "b"),
        (5, "c"),
        (9, "A "),
    ]
    docs = documents(spark, rows)
    expected = [(2, None), (5, "a"), (None, "b"), (5, "c"), (9, "A ")]
    assert collect_multiset(drop_exact_duplicates(docs)) == Counter(expected)
    assert collect_multiset(
        drop_exact_duplicates(docs, fold_case_and_space)
    ) == Counter(expected[:-1])


@pytest.mark.parametrize("words", [5, 40, 2000])
def test_minhash_estimates_jaccard_similarity(words):
    estimates = []
    for seed in range(60):
        tokens = [f"s{seed}w{i}" for i in range(words)]
        texts = pa.array([" ".join(tokens), " ".join(tokens[: words * 4 // 5])])
        sig_a, sig_b = minhash.compute_signatures(
            *minhash.hash_shingles(texts, 1), minhash.probe_order(128)
        )
        assert sig_a.all() and sig_b.all()
        estimates.append((sig_a == sig_b).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.02)


def brute_force_components(
    texts: list[str | None], shingle_size: int
) -> dict[int, tuple[int, int]]:
    """Compare all pairs to get each text's shingle count and its component's smallest index."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size, 0) + 1)
            if w
        }
        for w in tokenized
    ]
    roots = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return {i: (len(shingles), roots[i]) for i, shingles in enumerate(shingle_sets)}


def assert_matches_all_pairs(spark, texts, shingle_size: int, **options) -> None:
    actual = collect_by_id(
        near_duplicates(documents(spark, enumerate(texts)), shingle_size, **options)
    )
    summary = {i: (row["n_shingles"], row["component_id"]) for i, row in actual.items()}
    assert summary == brute_force_components(texts, shingle_size)
    assert all(row["kept"] == (i == row["component_id"]) for i, row in actual.items())


@pytest.mark.parametrize(("block_nodes", "links_per_task"), [(1000, 1000), (4, 100)])
def test_near_dedup_handles_chains_clusters_boilerplate_and_edge_cases(
    cluster, monkeypatch, block_nodes, links_per_task
):
    monkeypatch.setattr(near_dedup, "_BLOCK_NODES", block_nodes)
    monkeypatch.setattr(near_dedup, "_LINKS_PER_TASK", links_per_task)
    rng = Random(4)

    def mutate_words(words: list[str], n_edits: int) -> list[str]:
        positions = set(rng.sample(range(len(words)), n_edits))
        return [
            random_words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    chain = [random_words(rng, 100)]
    original = random_words(rng, 100)
    boilerplate = random_words(rng, 80)
    for _ in range(15):
        chain.append(mutate_words(chain[-1], 4))
    variants = [mutate_words(original, rng.randrange(1, 8)) for _ in range(60)]
    unrelated = [boilerplate + random_words(rng, 20) for _ in range(60)]
    texts = [
        " ".join(words) for words in chain + variants + unrelated + [original] * 30
    ]
    texts += [
        None,
        "",
        " \t",
        " \t",
        "one",
        "ONE\n",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
    ]
    rng.shuffle(texts)
    assert_matches_all_pairs(cluster, texts, 2)


@pytest.mark.parametrize("block_nodes", [1000, 5])
def test_near_dedup_links_isolated_pairs_within_lsh_bucket(
    spark, monkeypatch, block_nodes
):
    monkeypatch.setattr(near_dedup, "_BLOCK_NODES", block_nodes)
    rng = Random(5)
    prefix = random_words(rng, 60)
    suffixes = [random_words(rng, 12) for _ in range(25)]
    texts = [
        " ".join(prefix + suffix + [marker]) for marker in "ab" for suffix in suffixes
    ]
    assert_matches_all_pairs(spark, texts, 5, bands=4, rows=1)


def test_near_dedup_keeps_one_row_per_component(spark):
    text = " ".join(random_words(Random(6), 200))
    expected = [(7, text), (None, "alone"), (1, ""), (2, None)]
    rows = [(7, text), (8, f"{text} end"), (None, text), *expected]
    assert collect_multiset(drop_near_duplicates(documents(spark, rows))) == Counter(
        expected
    )
