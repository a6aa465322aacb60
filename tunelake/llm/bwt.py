"""Burrows-Wheeler transform (BWT), longest common prefix (LCP) array and suffix array of strings.

The index is built column by column (Bauer, Cox and Rosone, 2011; Cox, Garofalo, Rosone and
Sciortino, 2016). Each pass adds one symbol of every string, from right to left. It scans the
previous pass's file sequentially, merges in the new suffixes and writes the next file, computing
the ranks needed to position the next suffixes. Only one block of the index is in memory at a time.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tunelake.llm.arrays import run_start_mask
from tunelake.llm.storage import resolve_filesystem

_INT32_MAX = np.iinfo(np.int32).max


class SuffixBlock(NamedTuple):
    """A block of consecutive suffixes in sorted order."""

    symbol: np.ndarray  # BWT symbol, which precedes the suffix in the text
    lcp: np.ndarray  # length of the longest common prefix with the previous suffix
    suffix: np.ndarray  # start offset in the text


class _PassSuffixes(NamedTuple):
    """The suffixes inserted by one pass, in sorted order."""

    place: np.ndarray
    suffix: np.ndarray
    lcp: np.ndarray
    next_lcp: np.ndarray


def build_index(
    text: np.ndarray, folder: str, block_size: int = 1 << 15
) -> Iterator[SuffixBlock]:
    """Yield all suffixes of the strings in `text` in sorted order, block by block.

    `text` encodes the strings as positive integers, with a 0 before the first and after each. A 0
    sorts first and never compares equal, even to another 0. Intermediate files are written to a
    temporary directory under `folder`, and that directory is deleted at the end.
    """
    ends = np.flatnonzero(text == 0)[1:]
    zeros = np.zeros(len(ends), np.int32)
    pending = _PassSuffixes(np.arange(len(ends)), ends, zeros, zeros)
    bucket_sizes = np.zeros(text.max() + 1, np.int64)
    bucket_sizes[0] = len(ends)

    fs, parent = resolve_filesystem(folder)
    temp_dir = f"{parent}/index-{uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        # A trailing sentinel ensures that every inserted suffix has a successor in its own block.
        path = _write(
            fs, temp_dir, [SuffixBlock(*np.zeros((3, 1), np.int32))], block_size
        )
        while len(pending.place):
            symbols = text[pending.suffix - 1]
            counter = _RankCounter(pending.place, symbols, len(bucket_sizes))
            blocks = map(
                counter.read, _merge_suffixes(_read_blocks(fs, path), pending, symbols)
            )
            previous_path, path = path, _write(fs, temp_dir, blocks, block_size)
            fs.delete_file(previous_path)

            active = np.flatnonzero(symbols)
            np.add.at(bucket_sizes, symbols[active], 1)
            positions = np.cumsum(bucket_sizes)[symbols - 1] + counter.rank
            order = active[np.argsort(positions[active])]
            extended = (positions, pending.suffix - 1, counter.lcp, counter.next_lcp)
            pending = _PassSuffixes(*(values[order] for values in extended))
        for block in _read_blocks(fs, path):
            yield SuffixBlock(*(values[block.suffix > 0] for values in block))
    finally:
        fs.delete_dir(temp_dir)


def _merge_suffixes(
    blocks: Iterable[SuffixBlock], pending: _PassSuffixes, symbols: np.ndarray
) -> Iterator[SuffixBlock]:
    insert_positions = pending.place - np.arange(len(pending.place))
    offset = 0
    for block in blocks:
        in_block = slice(
            *np.searchsorted(insert_positions, [offset, offset + len(block.lcp)])
        )
        indices = insert_positions[in_block] - offset
        offset += len(block.lcp)
        lcp = np.insert(block.lcp, indices, pending.lcp[in_block])
        lcp[indices + np.arange(len(indices)) + 1] = pending.next_lcp[in_block]
        symbol = np.insert(block.symbol, indices, symbols[in_block])
        yield SuffixBlock(
            symbol, lcp, np.insert(block.suffix, indices, pending.suffix[in_block])
        )


class _RankCounter:
    """Scan a pass to compute the rank and LCPs of each new suffix with its BWT symbol prepended.

    `rank` counts the earlier occurrences of that symbol. The extended suffix's neighbors come from
    the symbol's previous and next occurrence. Its LCPs with them, `lcp` and `next_lcp`, are one
    more than the minimum LCP between the occurrences.
    """

    def __init__(self, positions: np.ndarray, symbols: np.ndarray, alphabet_size: int):
        self.rank, self.lcp, self.next_lcp = np.zeros((3, len(positions)), np.int64)
        self._places, self._passed = positions, 0
        tracked_symbols = np.unique(symbols[symbols > 0])
        self._slots = np.full(alphabet_size, -1, np.int32)
        self._slots[tracked_symbols] = np.arange(len(tracked_symbols))
        # Per tracked symbol: its count, the minimum LCP since its last occurrence, and the index
        # of the new suffix at that occurrence (-1 if none).
        self._seen = np.zeros(len(tracked_symbols), np.int64)
        self._least, self._last_owner = np.full((2, len(tracked_symbols)), -1)

    def read(self, block: SuffixBlock) -> SuffixBlock:
        size = len(block.lcp)
        new_ids = np.arange(
            *np.searchsorted(self._places, [self._passed, self._passed + size])
        )
        id_by_row = np.full(size, -1)
        id_by_row[self._places[new_ids] - self._passed] = new_ids
        self._passed += size

        slots = self._slots[block.symbol]
        rows = np.flatnonzero(slots >= 0)
        slot, rows = np.divmod(
            np.sort(slots[rows].astype(np.int64) * size + rows), size
        )
        is_first = run_start_mask(slot)
        suffix_ids = id_by_row[rows]
        indices = np.arange(len(rows))
        is_last = np.roll(is_first, -1)
        rank = self._seen[slot] + indices - np.maximum.accumulate(indices * is_first)
        min_lcp = _range_minima(
            block.lcp, np.where(is_first, 0, np.roll(rows, 1) + 1), rows + 1
        )
        extended_lcp = 1 + np.where(
            is_first, np.minimum(min_lcp, self._least[slot]), min_lcp
        )
        previous_ids = np.where(
            is_first, self._last_owner[slot], np.roll(suffix_ids, 1)
        )

        self.rank[suffix_ids[suffix_ids >= 0]] = rank[suffix_ids >= 0]
        self.lcp[suffix_ids[suffix_ids >= 0]] = extended_lcp[suffix_ids >= 0]
        self.next_lcp[previous_ids[previous_ids >= 0]] = extended_lcp[previous_ids >= 0]

        tail_min_lcp = np.append(
            np.minimum.accumulate(block.lcp[::-1])[::-1], _INT32_MAX
        )
        self._least = np.minimum(self._least, tail_min_lcp[0])
        self._least[slot[is_last]] = tail_min_lcp[rows[is_last] + 1]
        self._seen[slot[is_last]] = rank[is_last] + 1
        self._last_owner[slot[is_last]] = suffix_ids[is_last]
        return block


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range `values[start:end]`, using a sparse table."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    levels = np.frexp(ends - starts)[1] - 1
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])


def _write(
    fs: FileSystem, folder: str, blocks: Iterable[SuffixBlock], block_size: int
) -> str:
    path = f"{folder}/{uuid4().hex}.arrows"
    schema = pa.schema(dict.fromkeys(SuffixBlock._fields, pa.int32()))
    with fs.open_output_stream(path) as file, pa.ipc.new_stream(file, schema) as stream:
        for block in blocks:
            num_chunks = -(-len(block.lcp) // block_size)
            for chunk in zip(*(np.array_split(values, num_chunks) for values in block)):
                stream.write_batch(pa.record_batch(list(chunk), schema))
    return path


def _read_blocks(fs: FileSystem, path: str) -> Iterator[SuffixBlock]:
    with fs.open_input_stream(path) as file:
        for batch in pa.ipc.open_stream(file):
            yield SuffixBlock(*(values.to_numpy() for values in batch.columns))
