"""Array steps that tasks share: slicing Arrow batches, hashing, and sliding minima."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Working arrays are some twenty times their text, so this keeps them near the processor's cache.
_SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which the texts start and end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with little `text` each. No row is ever cut."""
    for batch in batches:
        if batch.num_rows:
            slice_of = flatten_bytes(batch["text"])[1][:-1] // _SLICE_BYTES
            for first, last in pairwise(
                [*np.flatnonzero(run_start_mask(slice_of)), batch.num_rows]
            ):
                yield batch.slice(first, last - first)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, least_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by a numeric `key`, in batches that part no two rows with one key."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= least_rows:
            rows = pa.concat_batches(waiting)
            keys = rows[key].to_numpy()
            complete = np.searchsorted(keys, keys[-1])
            waiting = [rows.slice(complete)]
            if complete:
                yield rows.slice(0, complete)
    if sum(map(len, waiting)):
        yield pa.concat_batches(waiting)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each row that differs from the one before."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive lists of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` numbers from `starts[i]` up, for each i in turn."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive lists of these lengths, the number of its list."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Consecutive values as Arrow lists of these lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` hashes, the index of its least one; of equal ones, the first.

    Only the upper 32 bits are compared. The choice depends on nothing outside the window.
    """
    least = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least.astype(np.uint32).astype(np.int64)
