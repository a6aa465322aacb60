"""Shingle hashing and MinHash LSH banding, using one-permutation hashing with optimal densification.

A single hash function partitions a set into bins, and each bin keeps its minimum (Li, Owen and
Zhang, 2012). An empty bin copies the first non-empty bin in its probe sequence, which is specific
to that bin and shared by all sets (Shrivastava, 2017). The probability that two sets match in a
bin then equals their Jaccard similarity.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tunelake.llm.arrays import (
    to_list_array,
    mix,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from tunelake.llm.words import NOT_SPACE, TokenizedTexts


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, flattened, and per-text counts.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    words = TokenizedTexts(texts, NOT_SPACE)
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    hashes = words.gram_hashes(shingle_size)[concat_ranges(words.bounds[:-1], counts)]
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    doc_indices = parent_indices(counts)
    is_distinct = run_start_mask(doc_indices, hashes)
    return hashes[is_distinct], np.bincount(
        doc_indices[is_distinct], minlength=len(counts)
    )


def probe_order(num_bins: int) -> np.ndarray:
    """Build the probe matrix used for densification.

    Entry [j, i] is `rank * num_bins + j`, where `rank` is the position of bin j in the probe
    sequence of bin i. Each bin probes itself first.
    """
    sort_keys = mix(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)).reshape(
        num_bins, num_bins
    )
    np.fill_diagonal(sort_keys, 0)
    return (
        sort_keys.argsort(axis=0).argsort(axis=0) * num_bins
        + np.arange(num_bins)[:, None]
    ).astype(np.int32)


def compute_signatures(
    hashes: np.ndarray, counts: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Return one MinHash signature row per set from `hash_shingles`. Empty sets get all zeros."""
    num_bins = len(probes)
    doc_indices = parent_indices(counts)
    bin_indices = ((hashes >> 32) * np.uint64(num_bins) >> 32).astype(np.int64)
    is_bin_min = run_start_mask(doc_indices, bin_indices)
    doc_indices = doc_indices[is_bin_min]
    bin_indices = bin_indices[is_bin_min]
    signatures = np.zeros((len(counts), num_bins), np.uint64)
    signatures[doc_indices, bin_indices] = hashes[is_bin_min]
    offsets = np.searchsorted(doc_indices, np.arange(len(counts) + 1)).tolist()
    for signature, (start, end) in zip(signatures, pairwise(offsets)):
        if 0 < end - start < num_bins:
            signature[:] = signature[
                probes[bin_indices[start:end]].min(axis=0) % num_bins
            ]
    return signatures


def sketch(
    batches: Iterable[pa.RecordBatch], shingle: int, bands: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with a 128-bit shingle set `digest`, `n_shingles` and per-band `buckets`."""
    probes = probe_order(bands * rows)
    multipliers = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | 1
    for batch in split_batches(batches):
        hashes, counts = hash_shingles(batch["text"], shingle)
        buckets = mix(
            (compute_signatures(hashes, counts, probes) * multipliers)
            .reshape(-1, rows)
            .sum(axis=1)
        )
        prefix_sums = (
            np.insert(np.cumsum(values), 0, 0) for values in (hashes, mix(hashes))
        )
        digest_halves = [
            np.diff(sums[counts_to_offsets(counts)]).view(np.int64)
            for sums in prefix_sums
        ]
        yield (
            batch.drop_columns("text")
            .append_column(
                "digest", pa.StructArray.from_arrays(digest_halves, ["high", "low"])
            )
            .append_column("n_shingles", pa.array(counts))
            .append_column(
                "buckets",
                to_list_array(buckets.view(np.int64), np.full(len(counts), bands)),
            )
        )


def spell_out(
    batches: Iterable[pa.RecordBatch], shingle: int
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with a `shingles` column containing its full set of shingle hashes."""
    for batch in split_batches(batches):
        hashes, counts = hash_shingles(batch["text"], shingle)
        shingles = to_list_array(hashes.view(np.int64), counts)
        yield batch.drop_columns("text").append_column("shingles", shingles)
