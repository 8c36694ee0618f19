"""Vectorized word splitting and shingling, without creating a Python object per word or shingle."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    get_byte_buffers,
    concat_ranges,
    mix64,
)

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def _make_separator_table(separators: Iterable[int]) -> bytes:
    separators = bytes(separators)
    return bytes.maketrans(separators, b" " * len(separators))


# Byte translation tables that define word boundaries by mapping every separator to a space.
CASE_SENSITIVE_TABLE = _make_separator_table(string.whitespace.encode())
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
LOWER_ALPHANUMERIC_TABLE = _make_separator_table(
    code for code in range(128) if not chr(code).isalnum()
).lower()


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` holds the per-text word offsets.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        empty, space = pa.array([b"", b" "], pa.large_binary())
        prefixed = pc.binary_join_element_wise(
            empty, texts.cast(pa.large_binary()), space
        )
        raw, text_offsets = get_byte_buffers(prefixed)
        # The padding lets ``hashes`` read eight bytes from anywhere in a word.
        data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def column(self) -> pa.Array:
        """Return all words as one binary array, for exact comparisons."""
        return to_binary_array(
            self.data[self.data != _SPACE], counts_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(chunks[starts] & _BYTE_MASKS[np.minimum(ends - starts, 8)])

        lengths = self.lengths
        hashes = (
            hash_chunks(self.starts, self.ends)
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        chunk_idx = concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]
        )
        np.add.at(hashes, word_idx, mix64(tail_hashes + chunk_idx.astype(np.uint64)))
        return hashes

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each shingle of ``width`` words, and the per-text shingle offsets.

        A non-empty text with fewer than ``width`` words produces one shingle of all its words.
        """
        padded, starts, offsets = self._shingle_layout(self.hashes(), width)
        return hash_ngrams(padded, width)[starts], offsets

    def shingle_numbers(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingle_hashes``, but return collision-free ids from dictionary encoding."""
        word_ids = self.column().dictionary_encode().indices.to_numpy() + 1
        padded, starts, offsets = self._shingle_layout(word_ids, width)
        shingle_word_ids = padded[starts[:, None] + np.arange(width)].ravel()
        shingles = to_binary_array(shingle_word_ids, np.arange(len(starts) + 1) * width)
        return shingles.dictionary_encode().indices.to_numpy(), offsets

    def _shingle_layout(self, values: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
        """Return word values zero-padded after each text, shingle starts and per-text offsets."""
        counts = self.counts
        offsets = counts_to_offsets(counts + width - 1)
        padded = np.zeros(offsets[-1], values.dtype)
        padded[concat_ranges(offsets[:-1], counts)] = values
        n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return (
            padded,
            concat_ranges(offsets[:-1], n_shingles),
            counts_to_offsets(n_shingles),
        )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into an n-gram hash."""
    count = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, width):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes)
