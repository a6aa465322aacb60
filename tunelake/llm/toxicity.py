"""Toxicity scoring using ordinal regression on bag-of-words features.

Tasks convert texts to hashed word and stem features. The model is fitted on a bounded sample of
the labelled rows and then scores every document in one pass, without a shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import to_list_array, parent_indices, split_batches
from tunelake.llm.ordinal import OrdinalModel, fit_ordinal
from tunelake.llm.rows import unused_column_name, text_or_empty
from tunelake.llm.words import LETTERS_AND_DIGITS, TokenizedTexts
from tunelake.operators.ranking import first_per_group
from tunelake.workspace import cached

# Word prefixes of these lengths are also features, so inflections and compounds share weights.
_STEM_BYTES = (4, 6, 8)
# Feature values scale with term frequency up to this cap, so one word can't flag a long document.
_SATURATION_FREQUENCY = 0.01


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    most_rows: int = 10_000,
    penalty: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_values: int = 10_000_000,
) -> OrdinalModel:
    """Fit a model on documents whose ids have a numeric grade in `labels` (higher is more severe).

    Samples at most `most_rows` documents deterministically by id hash. Texts are never truncated.
    If the sample has more than `most_values` feature values in total (8 bytes each), the documents
    with the most features are dropped.

    Supports any number of grades, including binary labels. Labels with a null id or grade are
    ignored. Ids are deduplicated, keeping the highest grade and the text that sorts first. With
    fewer than two distinct grades, the model always predicts the only grade (0 if there is none)
    and rejects nothing.
    """
    doc_id = F.col(id_column).alias("doc_id")
    grade = F.col(grade_column).cast("double")
    valid_labels = labels.select(doc_id, grade.alias("grade")).dropna()
    max_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sample_order = (F.xxhash64("doc_id"), "doc_id")
    sampled_labels = (
        max_grades.join(docs.select(doc_id), "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(most_rows)
    )

    texts = docs.select(doc_id, F.col(text_column).alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = first_per_group(texts, ["doc_id"], ["text"]).select(
        F.xxhash64("doc_id").alias("lot"),
        "grade",
        _normalize_text("text").alias("text"),
    )
    schema = "lot long, grade double, features array<int>, values array<float>"
    with cached(examples.mapInArrow(_featurize_batches, schema)) as featurized:
        model = fit_ordinal(
            _limit_to_feature_budget(featurized, most_values).toArrow().sort_by("lot"),
            penalty,
        )
    # Arrow would otherwise hold on to the sample's memory for the rest of the job.
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(
    docs: DataFrame,
    model: OrdinalModel,
    reject_from: float | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add the expected `severity`, the most likely `grade` and a `toxic` flag.

    A text is toxic if its severity is at least `reject_from`, which defaults to the midpoint of the
    two lowest grades. Null text is treated as empty, and identical texts get identical scores.
    """
    if reject_from is None:
        reject_from = model.grades[:2].mean() if len(model.grades) > 1 else np.inf

    @F.arrow_udf("severity double, grade double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        scores = [
            model.scores(*_extract_features(batch["text"]), len(batch))
            for batch in batches
        ]
        probabilities = model.chances(np.concatenate([[], *scores]))
        predictions = [
            probabilities @ model.grades,
            model.grades[probabilities.argmax(axis=1)],
        ]
        return pa.StructArray.from_arrays(predictions, ["severity", "grade"])

    prediction_column = unused_column_name(docs, "judged")
    severity = F.col(prediction_column)["severity"]
    grade = F.col(prediction_column)["grade"]
    new_columns = {
        "severity": severity,
        "grade": grade,
        "toxic": severity >= float(reject_from),
    }
    return (
        docs.withColumn(prediction_column, predict(_normalize_text(text_column)))
        .withColumns(new_columns)
        .drop(prediction_column)
    )


def drop_toxic(
    docs: DataFrame,
    model: OrdinalModel,
    reject_from: float | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that `score_toxicity` flags as toxic and return the rest unchanged."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return (
        score_toxicity(packed, model, reject_from)
        .filter(~F.col("toxic"))
        .select("row.*")
    )


def _limit_to_feature_budget(featurized: DataFrame, most_values: int) -> DataFrame:
    """Keep the examples with the fewest features, up to `most_values` feature values in total."""
    feature_count = F.size("features")
    sorted_counts = np.sort(featurized.select(feature_count).toArrow()[0].to_numpy())
    over_budget = sorted_counts[np.cumsum(sorted_counts) > most_values]
    return (
        featurized.filter(feature_count < int(over_budget[0]))
        if len(over_budget)
        else featurized
    )


def _normalize_text(text_column: str) -> Column:
    """Return lowercase UTF-8, replacing non-ASCII punctuation and other separators with spaces."""
    separators = r"[^\p{ASCII}\p{L}\p{M}\p{N}]"
    return F.regexp_replace(F.lower(text_or_empty(text_column)), separators, " ").cast(
        "binary"
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, feature hash, value) arrays for each text's distinct words and stems."""
    words = TokenizedTexts(texts, LETTERS_AND_DIGITS)
    text_index_bits = parent_indices(words.counts) << 32
    feature_groups = [(slice(None), words.hashes), *map(words.stems, _STEM_BYTES)]
    pairs = np.concatenate(
        [
            text_index_bits[indices] | hashes.astype(np.uint32)
            for indices, hashes in feature_groups
        ]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    values = np.minimum(counts / (words.counts[pairs >> 32] * _SATURATION_FREQUENCY), 1)
    return pairs >> 32, pairs.astype(np.int32), values.astype(np.float32)


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        row_indices, features, values = _extract_features(batch["text"])
        counts = np.bincount(row_indices, minlength=len(batch))
        featurized = batch.drop_columns("text").append_column(
            "features", to_list_array(features, counts)
        )
        yield featurized.append_column("values", to_list_array(values, counts))
