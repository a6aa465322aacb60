"""Test the column-wise BWT index and repeated substring removal against brute force."""

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    documents,
    random_words,
    collect_records,
    positions_to_spans,
)
from tunelake.llm.bwt import build_index
from tunelake.llm.corpus import read_table
from tunelake.llm.repeats import remove_repeats


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=12), min_size=1, max_size=8),
    st.integers(2, 40),
)
def test_index_matches_naive_suffix_sort(tmp_path_factory, strings, block_size):
    folder = tmp_path_factory.mktemp("index")
    text = [0, *(symbol for string in strings for symbol in (*string, 0))]
    suffixes = sorted(
        (text[pos : text.index(0, pos)], pos) for pos in range(1, len(text))
    )
    blocks = build_index(np.array(text, np.int32), str(folder), block_size)
    bwt, lcp, suffix_array = (
        np.concatenate(values).tolist() for values in zip(*blocks)
    )
    assert suffix_array == [pos for _, pos in suffixes]
    assert bwt == [text[pos - 1] for pos in suffix_array]
    assert lcp == [0] + [
        len(commonprefix([a, b])) for (a, _), (b, _) in zip(suffixes, suffixes[1:])
    ]
    assert not list(folder.iterdir())


def assert_matches_brute_force(docs, min_len: int, **options) -> list[dict]:
    rows = collect_records(remove_repeats(docs, min_len, **options))
    assert len(rows) == docs.count()
    texts = [(row["text"] or "").encode() for row in rows]
    counts = Counter(
        text[pos : pos + min_len]
        for text in texts
        for pos in range(len(text) - min_len + 1)
    )
    for row, text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for pos in range(len(text) - min_len + 1):
            if counts[text[pos : pos + min_len]] > 1:
                removed[pos : pos + min_len] = True
        assert row["spans"] == positions_to_spans(np.flatnonzero(removed).tolist())
        expected_parts = [
            text[span["start"] : span["end"]]
            for span in positions_to_spans(np.flatnonzero(~removed).tolist())
        ]
        assert row["kept_bytes"] == b"".join(expected_parts)
        assert row["kept_text"] == "".join(
            part.decode(errors="ignore") for part in expected_parts
        )
    return rows


@pytest.mark.parametrize("size", [1, 11, 70])
def test_random_small_alphabet_texts_match_brute_force(spark, size):
    rng = Random(size)
    base_text = "".join(rng.choices("ab\0é語", k=400))

    def concat_random_substrings() -> str:
        return "".join(
            base_text[rng.randrange(400) :][: rng.randrange(70)]
            for _ in range(rng.randrange(4))
        )

    texts = [None, "", "z", *(concat_random_substrings() for _ in range(25))]
    assert_matches_brute_force(documents(spark, enumerate(texts)), size)


def test_min_length_is_exact_and_matches_do_not_span_documents(spark):
    rng = Random(1)
    at_min, below_min, split = (
        "".join(rng.choices("abcdefgh", k=k)) for k in (400, 399, 600)
    )
    texts = [
        f"1{at_min}2",
        f"3{at_min}4",
        f"1{below_min}2",
        f"3{below_min}4",
        split[:300],
        split[300:],
        split,
    ]
    docs = documents(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    actual = collect_by_id(remove_repeats(docs))
    assert [actual[i]["kept_text"] for i in range(7)] == ["12", "34", *texts[2:]]


def test_handles_long_texts_periodic_texts_and_duplicate_rows(spark):
    rng = Random(2)
    long_text, duplicate_text, other_text = (
        " ".join(random_words(rng, count)) for count in (30_000, 100, 100)
    )
    rows = [
        (1, long_text + long_text[5000:6000]),
        (2, "x" * 401),
        (3, "ab" * 40_000),
        (4, duplicate_text),
        (4, duplicate_text),
    ]
    assert_matches_brute_force(
        documents(spark, [*rows, (4, other_text), (None, other_text[:500])]), 400
    )


def test_splitting_skewed_anchors_preserves_matches(cluster):
    rng = Random(3)
    passage = random_words(rng, 60)
    line = random_words(rng, 25)
    texts = (
        " ".join(
            random_words(rng, 50) + (passage if i % 2 else line) + random_words(rng, 50)
        )
        for i in range(60)
    )
    rows = assert_matches_brute_force(
        documents(cluster, enumerate(texts)), 400, most_pieces=3
    )
    assert all(len(row["spans"]) == row["doc_id"] % 2 for row in rows)


def test_matches_brute_force_across_batches_and_collections(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr("tunelake.llm.repeats._COLLECTION_PIECES", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = assert_matches_brute_force(
        read_table(session, data_root / "sf0.001", "documents"), 400
    )
    assert any(row["spans"] for row in rows)
