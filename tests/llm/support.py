"""Helpers for testing the text operators on small corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with three partitions."""
    return create_df(spark, DOCS_SCHEMA, list(rows)).repartition(3)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = collect_records(df)
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def random_words(rng: Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words of varying lengths and Unicode scripts."""
    prefixes = ("w", "é", "longerword", "語")
    return [
        f"{prefixes[n % 4]}{n}"
        for n in (rng.randrange(vocab_size) for _ in range(count))
    ]


def positions_to_spans(positions) -> list[dict]:
    """Merge consecutive positions into half-open [start, end) spans."""
    spans = []
    for position in sorted(positions):
        if spans and spans[-1]["end"] == position:
            spans[-1]["end"] += 1
        else:
            spans.append({"start": position, "end": position + 1})
    return spans
