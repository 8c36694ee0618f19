"""Tokenise texts piece by piece, caching token ids so that a repeated piece costs only a lookup.

Texts are split into pieces at word ends: before whitespace, or before a period or comma that
follows a letter. BPE tokenizers never merge or normalise across these boundaries, so a text's ids
are the concatenation of its pieces' ids.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable, Iterable
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import to_binary_array, get_byte_buffers

# Token ids are passed around and returned as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# A typical cache entry is three times this size, which keeps the hash table's load factor low.
_BYTES_PER_SLOT = 16
_PROBE_PIECES = (
    "It's",
    "  Three",
    "\n\n12,5",
    " café.",
    "\tend",
    ".",
    "\nx",
    ",y",
    " \n",
)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x3001))):
        *leading, last = character.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()
_IS_ASCII_SPACE, _IS_ASCII_LETTER = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.whitespace, string.ascii_letters)
)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Check that a tokenizer supports piecewise encoding, then broadcast its JSON (a few MB)."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(tokenizer_json)
    text_ids, *piece_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("".join(_PROBE_PIECES), *_PROBE_PIECES)
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    spans_pieces = any(
        token.rstrip or re.search(r"[\s.,]", token.content) for token in added_tokens
    )
    if spans_pieces or text_ids != [token_id for ids in piece_ids for token_id in ids]:
        raise ValueError(
            f"the tokens of {path} depend on text beyond the end of a word"
        )
    return spark.sparkContext.broadcast(tokenizer_json)


class _ByteStringPool:
    """An append-only list of byte strings with no per-item Python objects. Entry 0 is empty."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._bounds = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._bounds) * self._bounds.itemsize

    def extend(self, strings: list[bytes]) -> None:
        self._bounds[-1:] = array(
            "q", accumulate(map(len, strings), initial=len(self._data))
        )
        self._data += b"".join(strings)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class PieceEncoder:
    """A caching text encoder. ``encode_pieces`` maps each UTF-8 piece to its packed token ids.

    The cache is cleared once its pieces and ids exceed ``memory_bytes``. On a hash collision the
    newest piece takes the slot, and the evicted piece is re-encoded the next time it occurs.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[bytes]], Iterable[bytes]],
        memory_bytes: int = 2**25,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._memory_bytes = memory_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self._pieces.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget()
        data, text_offsets = get_byte_buffers(texts)
        piece_offsets = _find_piece_offsets(data, text_offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)
        ids, id_offsets = get_byte_buffers(
            self._ids.take(cache_indices).take(pieces.indices)
        )
        first_piece_indices = np.searchsorted(piece_offsets, text_offsets)
        return ids.view(ID_TYPE), id_offsets[first_piece_indices] // ID_TYPE.itemsize

    def _forget(self) -> None:
        self._pieces, self._ids = _ByteStringPool(), _ByteStringPool()
        self._entry_in_slot = np.zeros(
            self._memory_bytes // _BYTES_PER_SLOT + 1, np.int32
        )

    def _remember(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache index, encoding and inserting any cache misses."""
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, pieces), np.int64, len(pieces)) % len(
            self._entry_in_slot
        )
        cache_indices = self._entry_in_slot[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._pieces.take(cache_indices), distinct_pieces)
        )
        new_pieces = pieces[misses].tolist()
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._ids.extend(list(self._encode_pieces(new_pieces)))
        self._pieces.extend(new_pieces)
        self._entry_in_slot[slots[misses]] = cache_indices[misses]
        return cache_indices


def _find_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[2:] <= ord(" ")) + 2
    spaces = spaces[_IS_ASCII_SPACE[data[spaces]]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~_WHITESPACE_SUFFIX_TABLE[data[spaces - 2], data[spaces - 1]]
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punctuation] = _IS_ASCII_LETTER[data[punctuation - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
