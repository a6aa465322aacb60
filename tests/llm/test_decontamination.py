"""Test winnowing-based decontamination against a brute-force sliding window search."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.support import collect_by_id, documents, random_words, positions_to_spans
from tests.support import collect_multiset, create_df
from tunelake.llm.decontamination import drop_contaminated, find_contamination

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


@pytest.mark.parametrize("gram", [1, 6, 10])
def test_find_contamination_matches_brute_force(cluster, gram):
    rng = Random(gram)

    def random_text(count: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice(" ,_\n") for _ in range(count)
        )

    passage = random_words(rng, 40)
    items = [
        None,
        "",
        "?!",
        "Rare",
        " ".join(passage),
        *map(random_text, (7, 9, 10, 11, 25, 25)),
    ]
    texts = [
        None,
        "",
        "so rare.",
        "rarely",
        *(random_text(rng.randrange(80)) for _ in range(60)),
    ]
    texts += [
        " ".join(passage[start : start + size])
        for start in range(12)
        for size in (9, 10, 23)
    ]
    texts.append(" ".join(random_words(rng, 80_000) + passage[:10]))

    window_index = {}
    for item_id, words in enumerate(map(words_of, items)):
        for start in range(max(len(words) - 9, 1) if words else 0):
            window_index.setdefault(words[start : start + 10], set()).add(item_id)
    docs = documents(cluster, enumerate(texts))
    benchmark = create_df(cluster, ITEMS_SCHEMA, enumerate(items))
    actual = collect_by_id(find_contamination(docs, benchmark, gram=gram))
    sizes = set(map(len, window_index))
    for i, words in enumerate(map(words_of, texts)):
        candidates = (
            (pos, words[pos : pos + size])
            for size in sizes
            for pos in range(len(words))
        )
        hits = [(pos, window) for pos, window in candidates if window in window_index]
        hit_positions = {
            pos + offset for pos, window in hits for offset in range(len(window))
        }
        row = actual[i]
        assert (row["n_words"], row["n_hit"]) == (len(words), len(hit_positions))
        assert (row["spans"], row["contaminated"]) == (
            positions_to_spans(hit_positions),
            bool(hit_positions),
        )
        assert row["item_ids"] == sorted(
            {item_id for _, window in hits for item_id in window_index[window]}
        )


def test_filters_by_text_regardless_of_duplicate_or_null_ids(spark):
    rows = [(1, "a leak"), (1, "clean"), (1, "clean"), (None, "LEAK"), (None, None)]
    docs = documents(spark, rows)
    clean_docs = drop_contaminated(
        docs, create_df(spark, ITEMS_SCHEMA, [(None, "leak"), (None, "leak")])
    )
    assert collect_multiset(clean_docs) == Counter(
        [(1, "clean"), (1, "clean"), (None, None)]
    )
    assert collect_multiset(
        drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, []))
    ) == Counter(rows)
