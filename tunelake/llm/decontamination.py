"""Detect benchmark contamination in training text by winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of every window of
words (Schleimer, Wilkerson and Aiken, 2003). A shared window therefore yields the same fingerprint
at the same offset on both sides. The fingerprints are joined, and each match is extended left and
right by comparing the actual words, so every shared window is found and hash collisions cause no
false positives.

A size-bounded bitmap of the item fingerprints filters out nearly all clean text before the join.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import (
    concat_ranges,
    run_start_mask,
    split_batches,
    sliding_argmin,
)
from tunelake.llm.rows import (
    bytes_or_empty,
    total_span_length,
    merge_spans,
    row_key,
    unused_column_name,
    join_annotations,
)
from tunelake.llm.words import LETTERS_AND_DIGITS, TokenizedTexts
from tunelake.operators.joins import lookup_join
from tunelake.workspace import materialize, scratch, tidy

# The bitmap has one 64-bit cell per fingerprint up to this limit (32 MB). Beyond it, more false
# positives reach the join, but the result is unchanged.
_MAX_BITMAP_CELLS = 1 << 22

_SEED_SCHEMA = (
    "fingerprint long, span long, position long, lead long, words array<binary>"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    gram: int = 6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate every row with its overlap with the benchmark `items` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and any other scripts, with A to Z lowercased. Every
    sequence of `window` consecutive words in an item is searched for. Shorter items must match in
    full, and items without words are ignored. `gram` affects performance only.

    The new columns are `n_words`, `spans` (maximal runs of matched words, 0-based, end exclusive),
    `n_hit`, the sorted distinct `item_ids` and `contaminated`. A null text has no words. An item
    with a null id still counts as contamination but is omitted from `item_ids`.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must be from 1 to the length of the window")
    key = row_key(id_column, text_column)
    texts = docs.select(key.alias("key"), bytes_or_empty(text_column).alias("text"))
    item_texts = items.select(
        F.col("item_id").alias("key"), bytes_or_empty("text").alias("text")
    )

    with scratch(docs.sparkSession) as workspace:
        item_seeds, metrics = workspace.measure(
            _compute_fingerprints(
                item_texts, partial(_generate_item_seeds, window=window, gram=gram)
            ).distinct(),
            count=F.count("*"),
            spans=F.collect_set("span"),
        )
        bitmap = docs.sparkSession.sparkContext.broadcast(
            _build_bitmap(item_seeds, metrics["count"])
        )
        seed_fn = partial(
            _generate_document_seeds,
            spans=list(metrics["spans"]),
            gram=gram,
            bitmap=bitmap,
        )
        fingerprints = workspace.keep(_compute_fingerprints(texts, seed_fn))
        bitmap.destroy()

        doc_seeds = fingerprints.filter(F.col("fingerprint").isNotNull())
        matches = workspace.keep(_extend_seed_matches(doc_seeds, item_seeds))
        word_counts = fingerprints.groupBy("key").agg(
            F.max("position").alias("n_words")
        )
        doc_matches = matches.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        doc_matches = doc_matches.join(
            merge_spans(matches.drop("item_id").distinct()), "key"
        )
        annotations = materialize(word_counts.join(doc_matches, "key", "left"))

    annotated = join_annotations(
        docs, key, annotations, spans=F.array(), item_ids=F.array()
    )
    return annotated.withColumns(
        {"n_hit": total_span_length("spans"), "contaminated": F.size("spans") > 0}
    )


@tidy
def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    gram: int = 6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    key = row_key(id_column, text_column)
    texts = docs.select(key.alias("doc_id"), F.col(text_column).alias("text"))
    annotated = find_contamination(texts, items, window, gram)
    contaminated_keys = materialize(
        annotated.filter("contaminated").select(F.col("doc_id").alias("leaked"))
    )
    join_key = unused_column_name(docs, "key")
    return (
        docs.withColumn(join_key, key)
        .join(contaminated_keys.toDF(join_key), join_key, "anti")
        .drop(join_key)
    )


def _compute_fingerprints(texts: DataFrame, seed_fn) -> DataFrame:
    return texts.mapInArrow(
        seed_fn, f"key {texts.schema['key'].dataType.simpleString()}, {_SEED_SCHEMA}"
    )


def _winnow(
    words: TokenizedTexts, text_mask: np.ndarray, span: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and value of the minimum k-gram hash in each window of `span` words.

    Only texts selected by `text_mask` are included, and each position is returned once.
    """
    gram = min(gram, span)
    hashes = words.gram_hashes(gram)
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - span + 1, 0) * text_mask
    )
    positions = sliding_argmin(hashes, span - gram + 1)[window_starts]
    positions = positions[run_start_mask(positions)]
    return positions, hashes[positions].view(np.int64)


def _build_seed_batch(
    keys: pa.Array,
    words: TokenizedTexts,
    positions: np.ndarray,
    hashes: np.ndarray,
    span: int,
    gram: int,
) -> pa.RecordBatch:
    """Build a batch of fingerprints with all the context `words` that their windows can cover.

    `lead` is the number of context words before the fingerprint.
    """
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    local_positions = positions - words.bounds[text_indices]
    lookbehind = np.minimum(local_positions, span - min(gram, span))
    lookahead = np.minimum(words.bounds[text_indices + 1] - positions, span)
    return pa.record_batch(
        {
            "key": keys.take(text_indices),
            "fingerprint": hashes,
            "span": np.full(len(positions), span),
            "position": local_positions,
            "lead": lookbehind,
            "words": words.spelled(positions - lookbehind, lookbehind + lookahead),
        }
    )


def _generate_item_seeds(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"], LETTERS_AND_DIGITS)
        spans = np.minimum(words.counts, window)
        for span in np.unique(spans[spans > 0]).tolist():
            positions, hashes = _winnow(words, spans == span, span, gram)
            yield _build_seed_batch(batch["key"], words, positions, hashes, span, gram)


def _generate_document_seeds(
    batches: Iterable[pa.RecordBatch],
    spans: Sequence[int],
    gram: int,
    bitmap: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield seeds that pass the bitmap filter, plus a null-fingerprint end row per document."""
    cells = bitmap.value
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"], LETTERS_AND_DIGITS)
        for span in spans:
            positions, hashes = _winnow(words, words.counts > 0, span, gram)
            in_bitmap = (cells[(hashes >> 6) % len(cells)] >> (hashes & 63)) & 1 == 1
            if in_bitmap.any():
                yield _build_seed_batch(
                    batch["key"],
                    words,
                    positions[in_bitmap],
                    hashes[in_bitmap],
                    span,
                    gram,
                )
        nulls = pa.nulls(batch.num_rows, pa.int64())
        yield pa.record_batch(
            {
                "key": batch["key"],
                "fingerprint": nulls,
                "span": nulls,
                "position": words.counts,
                "lead": nulls,
                "words": pa.nulls(batch.num_rows, pa.list_(pa.binary())),
            }
        )


def _build_bitmap(item_seeds: DataFrame, count: int) -> np.ndarray:
    cells = np.zeros(min(count + 1024, _MAX_BITMAP_CELLS), np.int64)
    cell = F.pmod(F.shiftright("fingerprint", 6), F.lit(len(cells))).alias("cell")
    bits = F.bit_or(F.expr("shiftleft(1L, int(fingerprint & 63))")).alias("bits")
    nonzero_cells = item_seeds.groupBy(cell).agg(bits).toArrow()
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def _extend_seed_matches(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Extend fingerprint matches to runs of equal words, keeping those at least a window long."""
    item_lookup = item_seeds.drop("position").withColumnsRenamed(
        {"key": "item_id", "lead": "item_lead", "words": "item_words"}
    )

    def count_matching_words(offsets: Column) -> Column:
        def matches_at(offset: Column) -> Column:
            doc_word = F.get("words", (F.col("lead") + offset).cast("int"))
            item_word = F.get("item_words", (F.col("item_lead") + offset).cast("int"))
            return F.coalesce(doc_word == item_word, F.lit(False))

        # The last offset is outside the seed's context words, so there is always a mismatch.
        return F.array_position(F.transform(offsets, matches_at), False) - 1

    span, position = F.col("span"), F.col("position")
    start = position - count_matching_words(F.sequence(F.lit(-1), -span))
    end = position + count_matching_words(F.sequence(F.lit(0), span))
    joined = lookup_join(doc_seeds, item_lookup, ["fingerprint", "span"])
    runs = joined.select(
        "key", "item_id", "span", start.alias("start"), end.alias("end")
    )
    return runs.filter(F.col("end") - F.col("start") >= span).drop("span")
