"""An adaptive context-mixing range coder for blocks of token ids.

Each block starts from a fresh model and stores its own alphabet and checksum, so it can be
decoded independently and corruption cannot affect other blocks. Arithmetic coding is sequential
and hard to vectorise with numpy, so a block is split into *lanes* of consecutive ids that are
coded in lockstep. Each lane has its own range, and all lanes update one shared model.

Block layout: a header with the id count, the size of the next field and the CRC-32 of the ids as
32-bit integers; zlib-compressed per-lane code word counts and the delta-encoded alphabet; then
the code words, ordered by lane. All integers are little-endian u32.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from starsift.llm.arrays import sizes_to_offsets

BLOCK_IDS = 1 << 21

# Prime, so lanes start at different phases of periodic text and benefit from each other's model updates.
_IDS_PER_LANE = 509
_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_PRECISION = 24
_COUNT_PRECISION = 16
_PAIR_BITS = 16
_MIXING_CONTEXTS = 16
_MODEL_UPDATE_STEPS = (1, 2, 4, 8, 16, 32, 64, 128, 256, 384)
# The range stays between 2^31 and 2^63, which leaves the top bit of ``low`` for a carry.
_FULL_RANGE = np.uint64(1 << 63)
_LEAST_RANGE = np.uint64(1 << 31)


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or its decoded ids fail the checksum."""


class _MixtureModel:
    """Next-symbol distribution for each lane, represented as subintervals of [0, 2^24).

    The order-1 and order-2 models each predict the symbol that last followed their context. Order 0
    distributes the remaining probability by frequency. Weights are learned per *mixing context*:
    whether each prediction was correct last time, whether they agree and whether a match is in progress.
    Predictions are updated at every step; counts and weights are updated at increasing intervals.
    """

    def __init__(self, n_lanes: int, n_symbols: int):
        self._counts = np.zeros(n_symbols, np.int64)
        # Hit counts per mixing context: neither order, order 1 only, order 2 only, both.
        self._outcomes = np.ravel(
            [
                (64 >> context.bit_count(), 1, 1, 0)
                for context in range(_MIXING_CONTEXTS)
            ]
        )
        # Each entry is 4 * predicted symbol, plus the order if its last prediction was correct.
        self._after_symbol = np.zeros(n_symbols, np.int32)
        self._after_pair = np.zeros(1 << _PAIR_BITS, np.int32)
        self._step = 0
        self._new_symbols = []
        self._new_outcomes = []
        self._previous = np.zeros(n_lanes, np.intp)
        self._catch_up()
        self._predict(self._previous, np.zeros(n_lanes, np.uint8))

    def symbol_at(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's target."""
        start1, start2 = (
            self._scale * self._before.take(pred)
            for pred in (self._guess1, self._guess2)
        )
        start2 += self._weight1 * (self._guess1 <= self._guess2)
        # Remove both predictions' probability mass to map the target onto the order-0 scale.
        target = np.minimum(target, np.maximum(target - self._weight2, start2))
        target = np.minimum(target, np.maximum(target - self._weight1, start1))
        return self._owners.take((target / self._scale).astype(np.intp), mode="clip")

    def advance(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, and update the model with the symbols."""
        pred1 = self._guess1
        pred2 = self._guess2
        weight1 = self._weight1
        weight2 = self._weight2
        idx = symbol.astype(np.intp)
        hit1 = pred1 == symbol
        hit2 = pred2 == symbol
        start = (
            self._scale * self._before.take(idx)
            + weight1 * (pred1 < symbol)
            + weight2 * (pred2 < symbol)
        )
        size = (
            self._scale * self._frequencies.take(idx) + weight1 * hit1 + weight2 * hit2
        )

        entry = symbol << 2
        hit_flag1 = hit1.view(np.uint8)
        hit_flag2 = hit2.view(np.uint8) * 2
        # If several lanes share a context, the last write wins.
        self._after_symbol[self._previous] = entry | hit_flag1
        self._after_pair[self._pair] = entry | hit_flag2
        self._new_symbols.append(symbol)
        self._new_outcomes.append(self._situation * 4 + hit_flag1 + hit_flag2)
        self._step += 1
        if self._step in _MODEL_UPDATE_STEPS:
            self._catch_up()
        self._predict(idx, hit_flag2)
        return start.astype(np.uint64), size.astype(np.uint64)

    def _predict(self, symbol: np.ndarray, hit_flag2: np.ndarray) -> None:
        self._pair, self._previous = (self._previous * 40503 + symbol) & (
            (1 << _PAIR_BITS) - 1
        ), symbol
        entry1 = self._after_symbol.take(symbol)
        entry2 = self._after_pair.take(self._pair)
        self._guess1, self._guess2 = entry1 >> 2, entry2 >> 2
        preds_agree = (self._guess1 == self._guess2).view(np.uint8)
        self._situation = (entry1 | entry2).astype(np.uint8) & 3 | (
            preds_agree + hit_flag2
        ) * 4
        self._weight1, self._weight2, self._scale = self._shares.take(
            self._situation, axis=1
        )

    def _catch_up(self) -> None:
        for counts, pending in (
            (self._counts, self._new_symbols),
            (self._outcomes, self._new_outcomes),
        ):
            if pending:
                counts += np.bincount(np.concatenate(pending), minlength=len(counts))
                pending.clear()
        smoothed = 4 * self._counts + 1
        self._frequencies = (
            (smoothed << _COUNT_PRECISION) // smoothed.sum() + 1
        ).astype(np.int32)
        self._before = sizes_to_offsets(self._frequencies).astype(np.int32)
        self._owners = np.repeat(
            np.arange(len(smoothed), dtype=np.int32), self._frequencies
        )

        # Reserve some probability mass for order 0 so that every symbol has a non-empty interval.
        available_mass = (1 << _PRECISION) - 2 * len(self._owners)
        _, order1_only, order2_only, both = outcomes = self._outcomes.reshape(-1, 4).T
        weight1, weight2 = (
            available_mass * hits // outcomes.sum(axis=0)
            for hits in (order1_only, order2_only + both)
        )
        scale = ((1 << _PRECISION) - weight1 - weight2) // len(self._owners)
        self._shares = np.array([weight1, weight2, scale], np.int32)


def _lanes_and_steps(n_ids: int) -> tuple[int, int]:
    if not 0 < n_ids <= BLOCK_IDS:
        raise ValueError(f"A block holds 1 to {BLOCK_IDS} ids.")
    return -(-n_ids // _IDS_PER_LANE), min(n_ids, _IDS_PER_LANE)


def encode_block(ids: np.ndarray) -> bytes:
    """Encode 1 to ``BLOCK_IDS`` token ids as a compressed block."""
    n_lanes, steps = _lanes_and_steps(len(ids))
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used)
    symbols = np.zeros(n_lanes * steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]
    words, word_counts = _encode(
        symbols.reshape(n_lanes, steps).T.copy(), len(alphabet)
    )
    tables = zlib.compress(
        np.append(word_counts, np.diff(alphabet, prepend=0)).astype("<u4")
    )
    header = struct.pack(
        _HEADER_FORMAT, len(ids), len(tables), zlib.crc32(ids.astype("<u4"))
    )
    return header + tables + words.astype("<u4").tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if the block is corrupt."""
    try:
        n_ids, table_bytes, checksum = struct.unpack_from(_HEADER_FORMAT, block)
        n_lanes, steps = _lanes_and_steps(n_ids)
        tables = np.frombuffer(
            zlib.decompress(block[_HEADER_BYTES : _HEADER_BYTES + table_bytes]), "<u4"
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + table_bytes).astype(
            np.uint32
        )
        alphabet = np.cumsum(tables[n_lanes:], dtype="<i4")
        ids = alphabet[
            _decode(words, tables[:n_lanes], steps, len(alphabet)).T.ravel()[:n_ids]
        ]
    except (struct.error, zlib.error, ValueError, IndexError) as error:
        raise CorruptBlockError("A block's layout is damaged.") from error
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("A block fails its checksum.")
    return ids


def _encode(symbols: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode a ``(steps, n_lanes)`` symbol array, returning the code words and per-lane word counts."""
    steps, n_lanes = symbols.shape
    model = _MixtureModel(n_lanes, n_symbols)
    low, width = np.zeros(n_lanes, np.uint64), np.full(n_lanes, _FULL_RANGE)
    # Word i of a lane is stored at i * n_lanes + lane, with its carry in bit 32.
    words, cursor = np.zeros((steps + 2) * n_lanes, np.uint64), np.arange(n_lanes)

    def emit_words(lanes: np.ndarray) -> None:
        lane_low, write_pos = low[lanes], cursor[lanes]
        words[write_pos], cursor[lanes] = lane_low >> 31, write_pos + n_lanes
        low[lanes], width[lanes] = lane_low << 33 >> 1, width[lanes] << 32

    for symbol in symbols:
        start, size = model.advance(symbol)
        width >>= _PRECISION
        low += width * start
        width *= size
        emit_words((width < _LEAST_RANGE).nonzero()[0])
    for _ in range(2):
        emit_words(np.arange(n_lanes))

    word_counts = cursor // n_lanes
    words = words.reshape(-1, n_lanes).T[np.arange(steps + 2) < word_counts[:, None]]
    while (carries := words >> 32).any():
        words = (words & 0xFFFFFFFF) + np.roll(carries, -1)
    # A lane's initial code value has 63 bits. Prepend a padding bit to fill two 32-bit words.
    return (np.roll(words, 1) << 31 | words >> 1) & 0xFFFFFFFF, word_counts


def _quotient(offset: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Return the 24-bit ``offset // divisor``. Correcting a float overestimate is faster than integer division."""
    estimate = (
        (offset.view(np.int64) / divisor.view(np.int64) + 2.0**-20)
        .astype(np.int64)
        .view(np.uint64)
    )
    return estimate.astype(np.int32) - (estimate * divisor > offset)


def _decode(
    words: np.ndarray, word_counts: np.ndarray, steps: int, n_symbols: int
) -> np.ndarray:
    if word_counts.sum() != len(words):
        raise ValueError("The code is not as long as its lanes.")
    model = _MixtureModel(len(word_counts), n_symbols)
    symbols = np.zeros((steps, len(word_counts)), np.int32)
    cursor = sizes_to_offsets(word_counts)[:-1] + 2
    offset = words[cursor - 2].astype(np.uint64) << 32 | words[cursor - 1]
    width = np.full(len(word_counts), _FULL_RANGE)
    for step in range(steps):
        width >>= _PRECISION
        symbols[step] = symbol = model.symbol_at(_quotient(offset, width))
        start, size = model.advance(symbol)
        offset -= width * start
        width *= size
        lanes = (width < _LEAST_RANGE).nonzero()[0]
        read_pos = cursor[lanes]
        offset[lanes], cursor[lanes] = (
            offset[lanes] << 32 | words.take(read_pos, mode="clip"),
            read_pos + 1,
        )
        width[lanes] <<= 32
    return symbols
