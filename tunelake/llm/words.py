"""Vectorized tokenization of text batches into arrays of word offsets and hashes."""

import re

import numpy as np
import pyarrow as pa

from tunelake.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    to_list_array,
    mix,
    counts_to_offsets,
    concat_ranges,
)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


# Byte lookup tables for word characters. Both classes include all non-ASCII characters.
NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class TokenizedTexts:
    """A batch of UTF-8 texts as a flat sequence of words, with ASCII letters lowercased.

    Text i has `counts[i]` words, at indices `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, alphabet: bytes):
        data, offsets = flatten_bytes(texts)
        self._data = data.tobytes().lower()
        is_word_byte = np.frombuffer(self._data.translate(alphabet), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self._ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.bounds)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        """Compute a 64-bit hash per word by summing the hashes of its 8-byte blocks."""
        hashes = self._limbs(self._starts, self._ends)
        long_words = np.flatnonzero(self._ends - self._starts > 8)
        if len(long_words):
            starts = self._starts[long_words]
            ends = self._ends[long_words]
            extra_blocks = (ends - starts - 1) // 8
            block_hashes = self._limbs(
                np.repeat(starts, extra_blocks) + 8 * concat_ranges(1, extra_blocks),
                np.repeat(ends, extra_blocks),
            )
            hashes[long_words] += np.add.reduceat(
                block_hashes, counts_to_offsets(extra_blocks)[:-1]
            )
        return hashes

    def _limbs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the length and first eight bytes of each range."""
        blocks = np.ndarray(
            len(self._data) + 1, ">u8", self._data + bytes(8), strides=(1,)
        )
        lengths = (ends - starts).astype(np.uint64)
        return mix(
            (blocks[starts] >> (64 - 8 * np.minimum(lengths, 8)))
            ^ mix(lengths * GOLDEN_GAMMA)
        )

    def stems(self, prefix_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words longer than `prefix_bytes` (at most 8)."""
        indices = np.flatnonzero(self._ends - self._starts > prefix_bytes)
        return indices, mix(
            self._limbs(self._starts[indices], self._starts[indices] + prefix_bytes)
        )

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        remaining_words = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(self.hashes)
        )
        ngram_hashes = self.hashes.copy()
        for offset in range(1, ngram_size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-offset] += self.hashes[offset:] * (
                remaining_words[:-offset] > offset
            )
        return mix(ngram_hashes)

    def spelled(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.ListArray:
        """Return a list of `counts[i]` words starting at each `start_indices[i]`, as bytes."""
        offsets = np.append(
            np.column_stack([self._starts, self._ends]), len(self._data)
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self._data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        )
        return to_list_array(
            words_and_separators.take(2 * concat_ranges(start_indices, counts)), counts
        )
