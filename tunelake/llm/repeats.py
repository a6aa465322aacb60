"""Exact substring deduplication using suffix arrays.

A window is a byte string of the minimum repeat length. Building one suffix array for the whole
corpus would take a full pass per byte of its longest text, so the corpus is first partitioned in
a way that always keeps identical windows together:

1. A window's anchor is its minimum-hash substring (its minimizer). Consecutive windows sharing an
   anchor form a piece. Identical windows have the same anchor at the same offset.
2. Pieces whose anchor occurs only once contain no repeats. The rest are deduplicated and counted
   before their text is fetched, so any number of duplicates is cheap.
3. Pieces are shuffled by anchor into collections of a few megabytes, and each collection is
   indexed column by column (`bwt.py`). A window is repeated if the suffixes that start with it
   represent more than one occurrence.
4. A skewed anchor, with too many distinct pieces for one collection, is split recursively using
   longer anchors.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    counts_to_offsets,
    run_start_mask,
    rebatch_by_key,
    sliding_argmin,
)
from tunelake.llm.bwt import build_index
from tunelake.llm.patterns import let
from tunelake.llm.rows import (
    KEY_SCHEMA,
    bytes_or_empty,
    merge_spans,
    row_key,
    join_annotations,
)
from tunelake.operators.joins import lookup_join
from tunelake.operators.skew import repartition_for_fanout
from tunelake.sources.files import HadoopFileSystem
from tunelake.workspace import Scratch, materialize, scratch

_ANCHOR_BYTES = 64
_SYMBOL_BYTES = 16
_SCAN_BYTES = 1 << 16
_COLLECTION_PIECES = 8_000


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    most_pieces: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least `min_bytes` bytes.

    Occurrences may be in the same text and may overlap, but never cross text boundaries. All
    occurrences are removed, so a duplicate row loses its entire text unless the text is shorter
    than `min_bytes`.

    Adds `spans` (maximal removed ranges, as UTF-8 byte offsets), `kept_bytes` (the remaining
    bytes) and `kept_text` (the same, without characters split by a span). Null text is treated as
    empty. `most_pieces` limits the pieces per anchor in a collection and never affects the result.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    key = row_key(id_column, text_column)
    content = bytes_or_empty(text_column)
    texts = docs.select(
        key.alias("key"), F.lit(1).cast("long").alias("copies"), content.alias("text")
    )
    choices = min_bytes - min(_ANCHOR_BYTES, (min_bytes + 1) // 2) + 1
    with scratch(docs.sparkSession) as workspace:
        spans = _find_repeated_spans(texts, min_bytes, choices, most_pieces, workspace)
        annotations = materialize(merge_spans(spans))
    return join_annotations(docs, key, annotations, spans=F.array()).withColumns(
        {
            "kept_bytes": _remove_spans(content, _bytes_between).cast("binary"),
            "kept_text": _remove_spans(content, _characters_between),
        }
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, choices: int, most_pieces: int, workspace: Scratch
) -> DataFrame:
    """Return the repeated spans (key, start, end) in rows of (key, copies, text).

    `choices` is the number of candidate anchor positions per window.
    """
    schema = f"{KEY_SCHEMA}, copies long, start int, length int, lead int, anchor long, digest long"
    pieces = workspace.keep(
        texts.mapInArrow(
            partial(_split_into_pieces, window=window, choices=choices), schema
        )
    )
    anchor_counts = pieces.groupBy("anchor").agg(F.sum("copies").alias("copies"))
    repeated_anchors = workspace.keep(
        anchor_counts.filter("copies > 1").select("anchor")
    )
    pieces = workspace.keep(lookup_join(pieces, repeated_anchors, ["anchor"], "semi"))

    location_columns = ("key.high", "key.low", "start", "length", "lead")
    distinct_pieces = workspace.keep(
        pieces.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies"),
            *(
                F.first(name).alias(name.removeprefix("key."))
                for name in location_columns
            ),
        )
    )
    is_skewed = (F.col("count") > most_pieces) & F.lit(choices > 1)
    skewed_anchors, metrics = workspace.measure(
        distinct_pieces.groupBy("anchor").count().filter(is_skewed),
        anchors=F.count("*"),
    )
    piece_texts = _fetch_piece_texts(texts, distinct_pieces)
    piece_key = F.struct(F.col("anchor").alias("high"), F.col("digest").alias("low"))

    def search_pieces(df: DataFrame) -> DataFrame:
        sorted_pieces = (
            repartition_for_fanout(df, "anchor")
            .sortWithinPartitions("anchor")
            .withColumn("key", piece_key)
        )
        folder = HadoopFileSystem(df.sparkSession).qualified(workspace.folder)
        search_partition = partial(_search_repeats, window=window, folder=folder)
        return sorted_pieces.mapInArrow(
            search_partition, f"{KEY_SCHEMA}, start int, end int"
        )

    if metrics["anchors"]:
        piece_texts = workspace.keep(piece_texts)
        skewed_pieces = lookup_join(piece_texts, skewed_anchors, ["anchor"], "semi")
        skewed_pieces = workspace.keep(
            skewed_pieces.select(piece_key.alias("key"), "copies", "text")
        )
        piece_spans = search_pieces(
            lookup_join(piece_texts, skewed_anchors, ["anchor"], "anti")
        ).unionByName(
            _find_repeated_spans(
                skewed_pieces, window, max(choices // 8, 1), most_pieces, workspace
            )
        )
    else:
        piece_spans = search_pieces(piece_texts)

    occurrences = pieces.select(
        "key", F.col("start").alias("offset"), piece_key.alias("piece")
    )
    joined = lookup_join(
        occurrences,
        workspace.keep(piece_spans.toDF("piece", "start", "end")),
        ["piece"],
    )
    return joined.selectExpr("key", "offset + start AS start", "offset + end AS end")


def _fetch_piece_texts(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the pieces with their `text`, each read from one of its occurrences."""

    def attach_text(piece: Column) -> Column:
        content = F.substring("text", piece["start"] + 1, piece["length"])
        return piece.dropFields("start", "length").withField("text", content)

    pieces_by_key = pieces.groupBy(F.struct("high", "low").alias("key")).agg(
        F.collect_list(F.struct(*pieces.drop("high", "low").columns)).alias("pieces")
    )
    sources = (
        texts.select("key", "text").join(pieces_by_key, "key").dropDuplicates(["key"])
    )
    return sources.select(F.inline(F.transform("pieces", attach_text)))


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Yield metadata for each text's pieces. `lead` is the anchor's offset within its piece."""
    anchor_size = window - choices + 1
    powers = np.cumprod(np.full(_SCAN_BYTES + window, GOLDEN_GAMMA))
    inverses = np.cumprod(
        np.full(_SCAN_BYTES + window, np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64)))
    )
    inverses *= GOLDEN_GAMMA
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        # Bounds of each text's valid window starts. Windows outside them cross texts and are dropped.
        boundaries = np.union1d(offsets, offsets - window + 1)
        for base in range(0, len(data) - window + 1, _SCAN_BYTES):
            chunk = data[base : base + _SCAN_BYTES + window - 1]
            prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
            hashes = (
                prefix_sums[anchor_size:] - prefix_sums[:-anchor_size]
            ) * inverses[: len(prefix_sums) - anchor_size]
            anchors = sliding_argmin(hashes, choices)

            is_start = run_start_mask(anchors)
            is_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [base, base + len(is_start)]))
                ]
                - base
            ] = True
            starts = np.flatnonzero(is_start)
            ends = np.append(starts[1:], len(is_start)) + window - 1
            text_indices = np.searchsorted(offsets, base + starts, "right") - 1
            in_bounds = base + ends <= offsets[text_indices + 1]
            starts = starts[in_bounds]
            ends = ends[in_bounds]
            text_indices = text_indices[in_bounds]

            content = chunk.tobytes()
            piece_bytes = map(
                content.__getitem__, map(slice, starts.tolist(), ends.tolist())
            )
            digests = np.fromiter(map(xxhash.xxh3_64_intdigest, piece_bytes), np.uint64)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_indices),
                    "copies": batch["copies"].take(text_indices),
                    "start": (base + starts - offsets[text_indices]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "lead": (anchors[starts] - starts).astype(np.int32),
                    "anchor": hashes[anchors[starts]].view(np.int64),
                    "digest": digests.view(np.int64),
                }
            )


def _search_repeats(
    batches: Iterable[pa.RecordBatch], window: int, folder: str
) -> Iterator[pa.RecordBatch]:
    """Find repeats in pieces sorted by anchor, keeping each anchor within one collection."""
    for pieces in rebatch_by_key(batches, "anchor", _COLLECTION_PIECES):
        yield _search_collection(pieces, window, folder)


def _search_collection(
    pieces: pa.RecordBatch, window: int, folder: str
) -> pa.RecordBatch:
    """Return the repeated spans of each piece in a collection.

    The index uses multi-byte symbols aligned to the anchors, so identical windows are split at the
    same positions. A window consists of the tail of a BWT symbol, the full symbols shared by an
    LCP interval of suffixes, and the head of the next symbol.
    """
    width = min(_SYMBOL_BYTES, (window + 3) // 4)
    data, offsets = flatten_bytes(pieces["text"])
    lengths = np.diff(offsets)
    padding = -pieces["lead"].to_numpy() % width
    encoded, symbol_table, piece_starts = _encode_symbols(data, lengths, padding, width)
    bwt, lcp, suffix_array = map(np.concatenate, zip(*build_index(encoded, folder)))

    piece_indices = np.searchsorted(piece_starts, suffix_array, "right") - 1
    byte_offsets = (suffix_array - piece_starts[piece_indices]) * width - padding[
        piece_indices
    ]
    remaining_bytes = lengths[piece_indices] - byte_offsets
    copies = pieces["copies"].to_numpy()
    # One flag per window, plus a sentinel after each piece so runs don't merge across pieces.
    flag_offsets = counts_to_offsets(lengths - window + 2)
    is_repeated = np.zeros(flag_offsets[-1], bool)
    for tail_size in range(width):
        full_symbols, head_size = divmod(window - tail_size, width)
        rows = np.flatnonzero(
            (byte_offsets >= tail_size) & (remaining_bytes >= window - tail_size)
        )
        interval_ids = np.cumsum(lcp < full_symbols, dtype=np.int32)[rows, None].view(
            np.uint8
        )
        leading_bytes = symbol_table[bwt[rows], width - tail_size :]
        trailing_bytes = symbol_table[
            encoded[suffix_array[rows] + full_symbols], :head_size
        ]
        window_ids, _ = _factorize_rows(
            np.hstack([interval_ids, leading_bytes, trailing_bytes])
        )
        rows = rows[
            np.bincount(window_ids, copies[piece_indices[rows]])[window_ids] > 1
        ]
        is_repeated[
            flag_offsets[piece_indices[rows]] + byte_offsets[rows] - tail_size
        ] = True

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    span_piece_indices = np.searchsorted(flag_offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "key": pieces["key"].take(span_piece_indices),
            "start": (starts - flag_offsets[span_piece_indices]).astype(np.int32),
            "end": (ends - flag_offsets[span_piece_indices] + window - 1).astype(
                np.int32
            ),
        }
    )


def _encode_symbols(
    data: np.ndarray, lengths: np.ndarray, padding: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode pieces for `build_index`, returning (encoded text, symbol table, piece starts)."""
    symbol_counts = -(-(padding + lengths) // width) + 1
    separators = counts_to_offsets(symbol_counts)
    run_lengths = np.column_stack(
        [width + padding, lengths, (symbol_counts - 1) * width - padding - lengths]
    )
    is_data = np.repeat(
        np.tile([False, True, False], len(lengths)), run_lengths.ravel()
    )
    padded = np.zeros(len(is_data) + width, np.uint8)
    padded[:-width][is_data] = data
    codes, symbol_table = _factorize_rows(padded.reshape(-1, width))
    encoded = codes + 1
    encoded[separators] = 0
    return (
        encoded,
        np.vstack([np.zeros(width, np.uint8), symbol_table]),
        separators[:-1] + 1,
    )


def _factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the rows of a byte matrix, returning (codes, unique rows)."""
    num_rows, width = matrix.shape
    rows = pa.Array.from_buffers(
        pa.binary(width), num_rows, [None, pa.py_buffer(matrix.tobytes())]
    )
    encoded = rows.dictionary_encode()
    return encoded.indices.to_numpy(), flatten_bytes(encoded.dictionary)[0].reshape(
        -1, width
    )


def _remove_spans(
    content: Column, slice_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend("spans.end", 0)
        ends = F.array_append("spans.start", F.length(data))
        return F.zip_with(
            starts, ends, lambda start, end: slice_fn(data, start, end).cast("string")
        )

    return F.array_join(let(content, extract_gaps), "")


def _bytes_between(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start)


def _characters_between(data: Column, start: Column, end: Column) -> Column:
    def find_boundary(first: Column, last: Column) -> Column:
        def is_char_boundary(offset: Column) -> Column:
            return ~F.substring(data, offset + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        return F.get(F.filter(F.sequence(first, last), is_char_boundary), 0)

    return _bytes_between(
        data, find_boundary(start, start + 3), find_boundary(end, end - 3)
    )
