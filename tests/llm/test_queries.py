"""Test text queries against their SQL definitions, and every document operator on edge cases."""

from collections import Counter
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents
from tests.support import assert_same_table, collect_multiset, create_df, collect_tuples
from tunelake.llm import queries
from tunelake.llm.credentials import find_secrets
from tunelake.llm.decontamination import drop_contaminated, find_contamination
from tunelake.llm.definitions import sql_definitions
from tunelake.llm.exact_dedup import drop_exact_duplicates
from tunelake.llm.mixing import cyclic_weights, plan_mix, word_count
from tunelake.llm.near_dedup import drop_near_duplicates
from tunelake.llm.pii import find_personal_data
from tunelake.llm.repeats import remove_repeats
from tunelake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity


def items(docs):
    return create_df(docs.sparkSession, "item_id long, text string", [(1, "absent")])


def fit_dummy_model(docs):
    return fit_toxicity(docs, docs.select("doc_id", F.lit(0).alias("toxic")))


OPERATORS = {
    "repeats": remove_repeats,
    "near": drop_near_duplicates,
    "exact": drop_exact_duplicates,
    "score": lambda docs: score_toxicity(docs, fit_dummy_model(docs)),
    "clean": lambda docs: drop_toxic(docs, fit_dummy_model(docs)),
    "mix": lambda docs: plan_mix(docs, cyclic_weights(docs, [1]), word_count()),
    "personal": find_personal_data,
    "secrets": find_secrets,
    "overlap": lambda docs: find_contamination(docs, items(docs)),
    "decontaminate": lambda docs: drop_contaminated(docs, items(docs)),
}

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "key _key _KEY_ _facts _place _plan _judged _source source start size row node".split()


@pytest.mark.parametrize("name", sql_definitions())
def test_query_matches_sql_definition(spark, data_root, name):
    folder = data_root / "sf0.01"
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = conn.sql(sql_definitions()[name]).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, str(folder)).toArrow(), expected)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


# The PII and the credential are synthetic test data.
PERSONAL = "é a@1.2.3.4, SSN 123-45-6789"
SECRET = f"user=bob token={'0f' * 16}"
MANUAL_CASES = {
    "repeated_passages": (
        f"é{'x' * 401}.",
        (404, 401, 1, digest("é.")),
        (0, 0, 0, digest("")),
    ),
    "source_mix": ("two words", (2, 2, 2.0, 2), (0, 0, 0.0, 0)),
    "personal_data": (
        PERSONAL,
        (1, 1, 0, 0, digest("email:2:11,ip:4:11"), "email:2:11,ip:4:11,ssn:17:28"),
        (0, 0, 0, 0, digest(""), ""),
    ),
    "leaked_secrets": (
        SECRET,
        (1, 0, 1, digest("assign:9:47,hex:15:47"), "account:0:8,assign:9:47,hex:15:47"),
        (0, 0, 0, digest(""), ""),
    ),
}


@pytest.mark.parametrize("name", MANUAL_CASES)
def test_query_matches_hand_computed_values(spark, tmp_path, name):
    text, expected, expected_for_null = MANUAL_CASES[name]
    docs = create_df(
        spark,
        "doc_id long, text string, source string",
        [(1, text, "a"), (2, None, None)],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(collect_tuples(getattr(queries, name)(spark, tmp_path))) == [
        (1, *expected),
        (2, *expected_for_null),
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_conflicting_columns(spark, name):
    long_text = " ".join(map(str, range(100_000)))
    rows = [
        (1, None),
        (None, "a"),
        (None, "b"),
        (2, long_text),
        (3, "twice"),
        (3, "twice"),
        (3, "c"),
    ]
    extra_cols = {column: F.lit(column) for column in CONFLICTING_COLUMNS} | {
        "a.b": F.lit(None).cast("int")
    }
    docs = documents(spark, rows).withColumns(extra_cols)
    result = OPERATORS[name](docs.withColumn("spans", F.create_map(F.lit(1), F.lit(2))))
    assert len(set(result.columns)) == len(result.columns)
    expected = (
        Counter(set(collect_multiset(docs)))
        if name in ("near", "exact")
        else collect_multiset(docs)
    )
    assert (
        collect_multiset(result.select(*(f"`{column}`" for column in docs.columns)))
        == expected
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    docs = create_df(spark, "doc_id long, text string, source string", [])
    assert OPERATORS[name](docs).toArrow().num_rows == 0
