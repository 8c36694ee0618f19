"""Compress blocks of token ids with an adaptive context-mixing range coder.

A block is split into lanes that are coded in lockstep, one id per lane per step, so that every
operation is vectorised. Each lane has its own coder state, and all lanes share one model, which is
reset for every block. All arithmetic is on integers, so blocks are portable across machines.

Block layout (little-endian):

    4 bytes   "THR1"
    uint32    number of ids
    uint32    CRC-32 of the ids as uint32
    uint32    length of the tables
    tables    deflated uint32: each lane's digit count, then the delta-encoded distinct ids
    digits    24 bits each, concatenated in lane order
    uint32    CRC-32 of all the above
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from tallyhouse.llm.arrays import counts_to_offsets
from tallyhouse.llm.pieces import ID_TYPE

MAX_IDS_PER_BLOCK = 2**21

_MAGIC = b"THR1"
_HEADER = struct.Struct("<4sIII")
_IDS_PER_LANE = 512

# Each lane's range stays between one and two digits wide. The total frequency fits in one digit.
_DIGIT_BITS = 24
_RADIX = 1 << _DIGIT_BITS
_ORDER_0_MASS = 2**16
_MAX_BOOST = 2**22

_ORDER_2_SLOTS = 2**17
_PAIR_MULTIPLIER = 40_503
_STEPS_PER_REFRESH = 32
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1
_CONFIDENCE_PER_HIT = 3
_MIXER_STATES = 2 << 2 * _CONFIDENCE_BITS


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextMixingModel:
    """Mixes three predictions of each lane's next symbol into one frequency table.

    Order 0 derives each symbol's frequency from its running count. Orders 1 and 2 each store one
    predicted symbol per context, with a confidence that rises on hits and falls on misses. The
    mixer boosts each prediction by the observed odds of a hit in the current mixer state, which
    consists of both confidences and whether the predictions agree.
    """

    def __init__(self, num_symbols: int, num_lanes: int) -> None:
        self._counts = np.ones(num_symbols, np.int64)
        self._cells = np.zeros(num_symbols + _ORDER_2_SLOTS, np.int32)
        self._slots = np.repeat([[0], [num_symbols]], num_lanes, axis=1)
        # Hit counts per mixer state: neither prediction, order 1 only, order 2 only, or both.
        self._outcomes = np.tile([16, 1, 1, 0], (_MIXER_STATES, 1))
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()

    def predict(self) -> np.ndarray:
        """Look up the current contexts and return each lane's total frequency."""
        cells = self._cells.take(self._slots)
        self._guesses, self._trust = cells >> _CONFIDENCE_BITS, cells & _MAX_CONFIDENCE
        agree = self._guesses[0] == self._guesses[1]
        self._state = (self._trust[0] << _CONFIDENCE_BITS | self._trust[1]) << 1 | agree
        self._boosts = self._boost_table.take(self._state, axis=1)
        return self._boosts[0] + self._boosts[1] + self._starts[-1]

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose cumulative frequency intervals contain ``targets``.

        A boost occupies the start of its symbol's interval.
        """
        boost_offsets = targets - self._starts.take(self._guesses)
        second_is_lower = self._guesses[1] < self._guesses[0]
        boost_offsets[0] -= self._boosts[1] * second_is_lower
        boost_offsets[1] -= self._boosts[0] * ~second_is_lower
        boosts_below = np.minimum(np.maximum(boost_offsets, 0), self._boosts)
        return self._symbol_table.take(targets - boosts_below[0] - boosts_below[1])

    def take(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's interval, and update the model."""
        indices = symbols.astype(np.intp)
        hits = self._guesses == symbols
        boosts_below = self._boosts * (self._guesses < symbols)
        hit_boosts = self._boosts * hits
        start = self._starts.take(indices) + boosts_below[0] + boosts_below[1]
        width = self._widths.take(indices) + hit_boosts[0] + hit_boosts[1]

        confidence = np.minimum(
            self._trust + hits * np.int32(_CONFIDENCE_PER_HIT + 1) - 1, _MAX_CONFIDENCE
        )
        predictions = self._guesses + (confidence < 0) * (symbols - self._guesses)
        # When lanes share a context, ``put`` keeps the last lane's value.
        self._cells.put(
            self._slots, predictions << _CONFIDENCE_BITS | np.maximum(confidence, 0)
        )
        pair_hashes = (self._slots[0] * _PAIR_MULTIPLIER + indices) & (
            _ORDER_2_SLOTS - 1
        )
        self._slots[1] = len(self._counts) + pair_hashes
        self._slots[0] = indices

        self._pending.append((indices, (self._state << 1 | hits[1]) << 1 | hits[0]))
        self._steps += 1
        if self._steps % _STEPS_PER_REFRESH == 0 or self._steps.bit_count() == 1:
            self._refresh()
        return start, width

    def _refresh(self) -> None:
        if self._pending:
            symbols, outcomes = map(np.concatenate, zip(*self._pending))
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._pending.clear()
        self._widths = (1 + self._counts * _ORDER_0_MASS // self._counts.sum()).astype(
            np.int32
        )
        self._starts = counts_to_offsets(self._widths).astype(np.int32)
        self._symbol_table = np.repeat(
            np.arange(len(self._widths), dtype=np.int32), self._widths
        )
        misses, order1_hits, order2_hits, joint_hits = self._outcomes.T
        boosts = (
            np.stack([order1_hits, order2_hits + joint_hits])
            * self._starts[-1]
            // misses
        )
        self._boost_table = np.minimum(boosts, _MAX_BOOST).astype(np.int32)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress between 1 and ``MAX_IDS_PER_BLOCK`` token ids into a block."""
    if not 0 < len(ids) <= MAX_IDS_PER_BLOCK:
        raise ValueError(f"a block holds between 1 and {MAX_IDS_PER_BLOCK} ids")
    ids = np.ascontiguousarray(ids, ID_TYPE)
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    num_lanes, num_steps = _compute_lane_shape(len(ids))
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)

    model = _ContextMixingModel(len(alphabet), num_lanes)
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, _RADIX * _RADIX - 1)
    digits = np.zeros((num_steps + 2, num_lanes), np.uint32)
    write_pos = np.arange(num_lanes)
    for step_symbols in symbols.reshape(num_lanes, num_steps).T.copy():
        scale = range_size // model.predict()
        start, width = model.take(step_symbols)
        low += scale * start
        range_size = scale * width
        # Every lane writes its top digit, but only lanes that need renormalising advance.
        needs_renorm = (range_size < _RADIX).astype(np.int64)
        top_digit = low >> _DIGIT_BITS
        shift = needs_renorm * _DIGIT_BITS
        digits.put(write_pos, top_digit.astype(np.uint32))
        write_pos += needs_renorm * num_lanes
        low = (low - (top_digit * needs_renorm << _DIGIT_BITS)) << shift
        range_size <<= shift
    digits.put(write_pos, (low >> _DIGIT_BITS).astype(np.uint32))
    digits.put(write_pos + num_lanes, (low & _RADIX - 1).astype(np.uint32))

    digit_counts = write_pos // num_lanes + 2
    stream = _propagate_carries(
        digits.T[np.arange(num_steps + 2) < digit_counts[:, None]]
    )
    tables = zlib.compress(
        np.append(digit_counts, np.diff(alphabet, prepend=0)).astype("<u4"), 1
    )
    header = _HEADER.pack(_MAGIC, len(ids), zlib.crc32(ids), len(tables))
    body = (
        header
        + tables
        + stream.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if an integrity check fails."""
    body = block[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if not body.startswith(_MAGIC) or zlib.crc32(body) != checksum:
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, num_ids, ids_checksum, table_bytes = _HEADER.unpack_from(body)
    num_lanes, num_steps = _compute_lane_shape(num_ids)
    tables = np.frombuffer(zlib.decompress(body[_HEADER.size :][:table_bytes]), "<u4")
    alphabet = np.cumsum(tables[num_lanes:]).astype(ID_TYPE)
    stream = body[_HEADER.size + table_bytes :] + bytes(4)
    digits = np.ndarray(len(stream) // 3, "<i4", stream, strides=3) & _RADIX - 1

    model = _ContextMixingModel(len(alphabet), num_lanes)
    read_pos = counts_to_offsets(tables[:num_lanes])[:-1] + 2
    offset = digits[read_pos - 2].astype(np.int64) << _DIGIT_BITS | digits[read_pos - 1]
    range_size = np.full(num_lanes, _RADIX * _RADIX - 1)
    symbols = np.empty((num_steps, num_lanes), np.int32)
    for step_symbols in symbols:
        scale = range_size // model.predict()
        step_symbols[:] = model.symbols_at((offset // scale).astype(np.int32))
        start, width = model.take(step_symbols)
        range_size = scale * width
        needs_renorm = (range_size < _RADIX).astype(np.int64)
        shift = needs_renorm * _DIGIT_BITS
        offset = (offset - scale * start) << shift | digits.take(
            read_pos
        ) * needs_renorm
        read_pos += needs_renorm
        range_size <<= shift

    ids = alphabet.take(symbols).T.ravel()[:num_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _compute_lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the ids per lane. Trailing lanes are padded."""
    num_lanes = -(-num_ids // _IDS_PER_LANE)
    return num_lanes, -(-num_ids // num_lanes)


def _propagate_carries(digits: np.ndarray) -> np.ndarray:
    """Carry each digit's overflow into the previous digit. A lane's first digit never overflows."""
    overflow_indices = np.flatnonzero(digits >= _RADIX)
    while len(overflow_indices):
        digits[overflow_indices] -= _RADIX
        digits[overflow_indices - 1] += 1
        overflow_indices = overflow_indices[digits[overflow_indices - 1] >= _RADIX] - 1
    return digits
