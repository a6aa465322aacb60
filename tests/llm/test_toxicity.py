"""Test the ordinal regression toxicity model on held-out rows."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, documents, random_words, collect_records
from tests.support import create_df
from tunelake.llm.corpus import read_table
from tunelake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def test_classifies_held_out_documents(spark, data_root):
    docs, labels = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.filter("doc_id % 4 > 0"))
    holdout_labels = labels.filter("doc_id % 4 = 0").select(
        "doc_id", (F.col("toxic") > 0).alias("truth")
    )
    rows = collect_records(
        score_toxicity(docs, model)
        .join(holdout_labels, "doc_id")
        .select("toxic", "truth")
    )
    assert np.mean([row["toxic"] for row in rows if row["truth"]]) > 0.9
    assert np.mean([row["toxic"] for row in rows if not row["truth"]]) < 0.01


def test_predicts_multiple_grades_with_shared_weights(spark):
    rng = Random(7)
    # Synthetic placeholders for insults, keyed by toxicity grade.
    insults = {0: "", 1: "«Grumble»", 2: "snarl!", 5: "ROAR"}
    grades = [rng.choice(list(insults)) for _ in range(800)]
    texts = [
        " ".join([*random_words(rng, 20, 300), insults[grade]]) for grade in grades
    ]
    docs = documents(spark, [*enumerate(texts), (800, None), (801, "")])
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*enumerate(grades[:600]), (0, 0), (None, 5), (1, None), (999, 9)],
    )
    model = fit_toxicity(docs, labels)
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )

    scored = collect_by_id(score_toxicity(docs, model))
    for i in range(600, 800):
        assert scored[i]["severity"] == pytest.approx(grades[i], abs=0.4)
        assert (scored[i]["grade"], scored[i]["toxic"]) == (grades[i], grades[i] > 0)
    assert scored[800]["severity"] == scored[801]["severity"] < 0.5
    assert (
        drop_toxic(docs, model, reject_from=1.5).count()
        == sum(g < 2 for g in grades) + 2
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, ((i, f"word{i} {'growl' * (i % 2)}") for i in range(200)))
    labels = create_df(spark, LABELS_SCHEMA, [(i, i) for i in range(200)])
    model_a, model_b = (
        fit_toxicity(df, labels, most_rows=6) for df in (docs, docs.repartition(5))
    )
    assert len(model_a.grades) == 6
    assert model_a.grades.tolist() == model_b.grades.tolist()


def test_training_sample_excludes_texts_over_size_limit(spark):
    lengths = [3, 3, 3, 50_000, 3, 50_000]
    docs = documents(
        spark, enumerate(" ".join(random_words(Random(n), n)) for n in lengths)
    )
    labels = create_df(spark, LABELS_SCHEMA, [(i, i) for i in range(6)])
    assert fit_toxicity(docs, labels, most_values=1000).grades.tolist() == [0, 1, 2, 4]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_drops_no_rows_with_fewer_than_two_grades(spark, labels):
    docs = documents(spark, [(1, "a"), (2, None)])
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, labels))
        ).count()
        == 2
    )
