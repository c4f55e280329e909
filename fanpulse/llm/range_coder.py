"""An adaptive context-mixing range coder for token ids, in independent, checksummed blocks.

An id's probability is a weighted sum of three predictions: its frequency so far in the block (order 0), whether it
was the last id to follow the previous id (order 1), and whether it was the last to follow the previous two (order 2).
The weights are learned online, separately for each confidence state. The model resets for each block, so blocks can
be decoded independently, and thousands of them are processed in lockstep as vectorised lanes of NumPy arrays.

Block layout: `BLOCK_HEADER`, the delta-encoded distinct ids, the range code, and a CRC-32 of the preceding bytes.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from fanpulse.llm.arrays import distinct, offsets

BLOCK_IDS = 4096
# Blocks per batch for decoding, encoding and the encoder's modelling pass, respectively.
LANES = 2560
ENCODER_LANES = 640
STRIP_LANES = 8
# Header fields: id count, byte size of the gaps, byte size of the range code, and CRC-32 of the ids.
BLOCK_HEADER = struct.Struct(">HIHI")
CHECKSUM = struct.Struct(">I")
# Order-0 counts and mixing weights are refreshed at these positions; orders 1 and 2 are updated after every id.
REFRESH_POINTS = (0, 64, 256, 704, 1600)
# Each block's order-2 hash table has 2**10 16-bit entries: a symbol plus check bits to detect context collisions.
ORDER_2_BITS = 10
CHECK_MASK = 7
MAX_WEIGHT = 1 << 19
# The range is kept between 2**30 and 2**62 by renormalising 32 bits at a time.
RANGE_BITS = 30
WORD_BITS = 32

_SYMBOL_BITS = 12
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
# Four order-1 states (unseen, seen once, last missed, last hit) by three order-2 states (absent, agrees, disagrees).
_STATES = 4 * 3
# Bit width of each field of a packed interval: start, length and total.
_STRETCH_BITS = 21
_STRETCH_MASK = (1 << _STRETCH_BITS) - 1


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum validation."""


class _Prediction(NamedTuple):
    """The symbols predicted by orders 1 and 2, their weights in the current state, and the total weight."""

    guess_one: np.ndarray
    guess_two: np.ndarray
    state: np.ndarray
    weight_one: np.ndarray
    weight_two: np.ndarray
    total: np.ndarray


class _ContextMixer:
    """Mixes the three orders for a batch of blocks. A symbol is an id's index among the distinct ids of its block.

    Symbols map to consecutive cumulative-frequency intervals. An interval's length is the symbol's order-0 count plus
    the weights of the higher orders that predict it. All arrays must broadcast against `alphabet_sizes`.
    """

    def __init__(self, alphabet_sizes: np.ndarray):
        shape = alphabet_sizes.shape
        self._sizes = alphabet_sizes
        self.first = offsets(alphabet_sizes)[:-1].reshape(shape).astype(np.int32)
        self._first_state = (
            np.arange(alphabet_sizes.size, dtype=np.int32).reshape(shape) * _STATES
        )
        self._counts = np.ones(alphabet_sizes.sum(), np.int32)
        self._below = np.zeros(len(self._counts) + 1, np.int32)
        self._tally = np.zeros(alphabet_sizes.size * _STATES * 4, np.int32)
        self._symbols = self._owners = None

    def refresh(self, step: int) -> None:
        """Recompute the cumulative counts and mixing weights from the first `step` symbols."""
        np.cumsum(self._counts, dtype=np.int32, out=self._below[1:])
        self._base, self._seen, self._owners = (
            self._below[self.first],
            (self._sizes + step).astype(np.int32),
            None,
        )
        # An order's weight relative to order 0 is the ratio of its hits to the cases where both higher orders missed.
        # Hits expected by chance are credited to order 0.
        misses, order1_only, order2_only, both_hits = self._tally.reshape(
            -1, 4
        ).T.astype(np.int64)
        total = np.repeat(self._seen, _STATES)
        sum_sq = np.repeat(
            np.add.reduceat(
                self._counts * self._counts, self.first.ravel(), dtype=np.int32
            ),
            _STATES,
        )
        chance_hits = np.minimum(
            misses * sum_sq // (total * total - sum_sq + 1), order2_only + both_hits
        )
        self._weights_one, self._weights_two = (
            (total * (hits - chance_hits) // (misses + chance_hits + 1))
            .clip(0, MAX_WEIGHT)
            .astype(np.int32)
            for hits in (order1_only, order2_only + both_hits)
        )

    def forecast(
        self, order1_entry: np.ndarray, order2_entry: np.ndarray, check: np.ndarray
    ) -> _Prediction:
        """Predict from table entries, which pack a symbol with its confidence (order 1) or check bits (order 2)."""
        predicted1 = order1_entry & _SYMBOL_MASK
        has_order2 = (order2_entry >> _SYMBOL_BITS == check).astype(np.int32)
        symbol_delta = ((order2_entry & _SYMBOL_MASK) - predicted1) * has_order2
        state = (
            self._first_state
            + 3 * (order1_entry >> _SYMBOL_BITS)
            + has_order2
            + (symbol_delta != 0)
        )
        weight1 = _look_up(self._weights_one, state)
        weight2 = _look_up(self._weights_two, state)
        total = self._seen + weight1 + weight2
        return _Prediction(
            predicted1, predicted1 + symbol_delta, state, weight1, weight2, total
        )

    def stretches(
        self, prediction: _Prediction, symbols: np.ndarray, learn: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each symbol's interval, updating the model statistics if `learn` is set."""
        indices = (self.first + symbols).astype(np.intp)
        cum_low = _look_up(self._below, indices)
        cum_high = _look_up(self._below[1:], indices)
        hit1 = symbols == prediction.guess_one
        hit2 = symbols == prediction.guess_two
        if learn:
            outcomes = 4 * prediction.state + (
                2 * hit2.view(np.uint8) + hit1.view(np.uint8)
            )
            np.add.at(self._counts, indices.ravel(), np.int32(1))
            np.add.at(self._tally, outcomes.ravel().astype(np.intp), np.int32(1))
        starts = (
            cum_low
            - self._base
            + prediction.weight_one * (prediction.guess_one < symbols)
        )
        starts += prediction.weight_two * (prediction.guess_two < symbols)
        return (
            starts,
            cum_high
            - cum_low
            + prediction.weight_one * hit1
            + prediction.weight_two * hit2,
        )

    def symbols_at(self, prediction: _Prediction, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the cumulative frequencies in `targets`."""
        if self._symbols is None:
            self._symbols = np.concatenate(
                [np.arange(size, dtype=np.int16) for size in self._sizes]
            )
        if self._owners is None:
            self._owners = np.repeat(self._symbols, self._counts)
        predicted1, predicted2, _, weight1, weight2, _ = prediction
        targets = targets.astype(np.int32) + self._base
        order2_first_mask = (predicted2 - predicted1) >> 31
        offset1 = (
            targets
            - _look_up(self._below, self.first + predicted1)
            - (weight2 & order2_first_mask)
        )
        offset2 = (
            targets
            - _look_up(self._below, self.first + predicted2)
            - (weight1 & ~order2_first_mask)
        )
        targets -= np.minimum(offset1 & ~(offset1 >> 31), weight1)
        targets -= np.minimum(offset2 & ~(offset2 >> 31), weight2)
        return _look_up(self._owners, targets).astype(np.int32)


def encode_blocks(ids: np.ndarray) -> Iterator[bytes]:
    """Encode token ids in blocks of up to `BLOCK_IDS` ids."""
    steps = min(BLOCK_IDS, len(ids))
    for batch in batched(
        (ids[start : start + steps] for start in range(0, len(ids), BLOCK_IDS)),
        ENCODER_LANES,
    ):
        alphabets = []
        intervals = np.empty((steps, len(batch)), np.int64)
        for chunk in batched(batch, STRIP_LANES):
            unique_ids = [distinct(block.astype(np.int32)) for block in chunk]
            intervals[:, len(alphabets) : len(alphabets) + len(unique_ids)] = (
                _compute_symbol_intervals(chunk, unique_ids, steps).T
            )
            alphabets += unique_ids
        for block, alphabet, code in zip(batch, alphabets, _encode_lanes(intervals)):
            gaps = _encode_gaps(alphabet)
            content = (
                BLOCK_HEADER.pack(len(block), len(gaps), len(code), ids_crc32(block))
                + gaps
                + code
            )
            yield content + CHECKSUM.pack(zlib.crc32(content))


def split_blocks(data: bytes | memoryview) -> Iterator[bytes]:
    """Split a buffer of concatenated blocks into individual blocks."""
    offset = 0
    while offset < len(data):
        if offset + BLOCK_HEADER.size > len(data):
            raise CorruptBlockError("the last block is cut off")
        _, gap_bytes, code_bytes, _ = BLOCK_HEADER.unpack_from(data, offset)
        end = offset + BLOCK_HEADER.size + gap_bytes + code_bytes + CHECKSUM.size
        yield bytes(data[offset:end])
        offset = end


def decode_blocks(blocks: Iterator[bytes]) -> Iterator[np.ndarray]:
    """Decode each block to token ids. Accepts any subset of the blocks from a single `encode_blocks` call."""
    for batch in batched(map(_parse_block, blocks), LANES):
        counts, checksums, alphabets, codes = zip(*batch)
        symbols = _decode_lanes(
            codes, np.array([len(alphabet) for alphabet in alphabets]), max(counts)
        )
        for count, checksum, alphabet, lane in zip(
            counts, checksums, alphabets, _iter_columns(symbols)
        ):
            ids = alphabet.take(lane[:count])
            if ids_crc32(ids) != checksum:
                raise CorruptBlockError(
                    "a block decodes to other ids than were written"
                )
            yield ids


def ids_crc32(ids: np.ndarray) -> int:
    """Compute the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _compute_symbol_intervals(
    blocks: Sequence[np.ndarray], alphabets: Sequence[np.ndarray], steps: int
) -> np.ndarray:
    """Compute the packed interval of every id, one row per block. Short blocks are padded with symbol 0.

    The encoder has all symbols up front, so it reproduces the decoder's table lookups by sorting on context.
    """
    padded = np.zeros((len(blocks), steps + 2), np.int32)
    id_to_symbol = np.empty(max(alphabet[-1] for alphabet in alphabets) + 1, np.int32)
    for block, alphabet, row in zip(blocks, alphabets, padded):
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        row[2 : 2 + len(block)] = _look_up(id_to_symbol, block)
    symbols = padded[:, 2:].copy()
    last = padded[:, 1:-1]
    slots, check = _hash_order_2_context(padded[:, :-2], last)
    entries1 = np.zeros(symbols.size, np.int32)
    entries2 = np.full(symbols.size, -1, np.int32)

    sort_idx, is_seen = _sort_by_context(last)
    successors = _look_up(symbols.ravel(), sort_idx)
    was_seen = np.append(np.int32(0), is_seen)[:-1]
    was_hit = np.append(False, successors[1:] == successors[:-1])[:-1]
    entries1[sort_idx[1:]] = (
        _order_1_entry(successors[:-1], was_seen, was_hit) * is_seen
    )
    sort_idx, is_seen = _sort_by_context(slots)
    entries2[sort_idx[1:]] = _look_up(
        (check << _SYMBOL_BITS | symbols).ravel(), sort_idx[:-1]
    ) | (is_seen - 1)

    mixer = _ContextMixer(np.array([[len(alphabet)] for alphabet in alphabets]))
    packed = np.empty(symbols.shape, np.int64)
    for start, end in pairwise(
        [*(point for point in REFRESH_POINTS if point < steps), steps]
    ):
        mixer.refresh(start)
        prediction = mixer.forecast(
            *(
                arr.reshape(symbols.shape)[:, start:end]
                for arr in (entries1, entries2, check)
            )
        )
        starts, lengths = mixer.stretches(
            prediction, symbols[:, start:end], learn=end < steps
        )
        packed[:, start:end] = (
            starts.astype(np.int64) << _STRETCH_BITS | lengths
        ) << _STRETCH_BITS | prediction.total
    return packed


def _sort_by_context(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices sorted by block, context and position, and whether each adjacent pair shares a context."""
    num_lanes, steps = contexts.shape
    sort_keys = contexts << _SYMBOL_BITS | np.arange(steps, dtype=np.int32)
    sort_keys.sort()
    sort_idx = (sort_keys & _SYMBOL_MASK) + np.arange(
        0, num_lanes * steps, steps, dtype=np.int32
    )[:, None]
    is_seen = (np.diff(sort_keys.ravel() >> _SYMBOL_BITS) == 0).astype(np.int32)
    is_seen[steps - 1 :: steps] = 0
    return sort_idx.ravel().astype(np.intp), is_seen


def _hash_order_2_context(
    second_last: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash two symbols to a slot in the block's order-2 table, plus check bits to detect collisions."""
    hashed = ((second_last << _SYMBOL_BITS | last) * 0x61C88647).view(np.uint32) >> (
        29 - ORDER_2_BITS
    )
    return hashed.view(np.int32) >> 3, hashed.view(np.int32) & CHECK_MASK


def _order_1_entry(
    symbols: np.ndarray, was_seen: np.ndarray, was_hit: np.ndarray
) -> np.ndarray:
    return (1 + was_seen + (was_seen & was_hit)) << _SYMBOL_BITS | symbols


def _look_up(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # All indices are in bounds; "wrap" is used only because it is the fastest mode.
    return table.take(indices, mode="wrap")


def _encode_lanes(intervals: np.ndarray) -> Iterator[bytes]:
    """Range-encode each column. Output words overwrite the column's consumed intervals in place."""
    num_lanes = intervals.shape[1]
    words = intervals.ravel()
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, 1 << RANGE_BITS)
    cursor = np.arange(num_lanes)
    for row in intervals:
        scale = width // (row & _STRETCH_MASK)
        low += scale * (row >> 2 * _STRETCH_BITS)
        width = scale * (row >> _STRETCH_BITS & _STRETCH_MASK)
        renorm_lanes = (width < 1 << RANGE_BITS).nonzero()[0]
        renorm_low = low[renorm_lanes]
        write_pos = cursor[renorm_lanes]
        words[write_pos], cursor[renorm_lanes] = (
            renorm_low >> RANGE_BITS,
            write_pos + num_lanes,
        )
        low[renorm_lanes] = (renorm_low & ((1 << RANGE_BITS) - 1)) << WORD_BITS
        width[renorm_lanes] <<= WORD_BITS
    for lane, count in enumerate((cursor // num_lanes).tolist()):
        # A word's 33rd bit carries into the preceding words. One big-integer addition propagates all carries.
        carries, digits = (
            int.from_bytes(half.tobytes())
            for half in _split_high_low(intervals[:count, lane])
        )
        code = ((digits + (carries << WORD_BITS)) << (RANGE_BITS + WORD_BITS)) + int(
            low[lane]
        )
        yield code.to_bytes(4 * (count + 1))


def _split_high_low(values: np.ndarray) -> np.ndarray:
    return values.astype(">i8").view(">u4").reshape(-1, 2).T


def _decode_lanes(
    codes: Sequence[bytes], alphabet_sizes: np.ndarray, steps: int
) -> np.ndarray:
    """Decode the range codes into a symbol matrix with one column per code."""
    mixer = _ContextMixer(alphabet_sizes)
    num_lanes = len(codes)
    table1 = np.zeros(alphabet_sizes.sum(), np.int16)
    table2 = np.full(num_lanes << ORDER_2_BITS, -1, np.int16)
    first_slot = np.arange(num_lanes, dtype=np.int32) << ORDER_2_BITS
    decoded = np.empty((steps, num_lanes), np.int16)
    words = np.frombuffer(b"".join(codes), ">u4").astype(np.uint32)
    cursor = offsets([len(code) // 4 for code in codes])[:-1]
    code_offset = words[cursor].astype(np.int64)
    width = np.full(num_lanes, 1 << RANGE_BITS)
    second_last = last = np.zeros(num_lanes, np.int32)
    for step in range(steps):
        if step in REFRESH_POINTS:
            mixer.refresh(step)
        slots, check = _hash_order_2_context(second_last, last)
        order1_idx = (mixer.first + last).astype(np.intp)
        order2_idx = (first_slot + slots).astype(np.intp)
        order1_entry = _look_up(table1, order1_idx).astype(np.int32)
        prediction = mixer.forecast(
            order1_entry, _look_up(table2, order2_idx).astype(np.int32), check
        )
        scale = width // prediction.total
        symbols = mixer.symbols_at(prediction, code_offset // scale)
        starts, lengths = mixer.stretches(
            prediction, symbols, learn=step < REFRESH_POINTS[-1]
        )

        was_seen = (order1_entry > _SYMBOL_MASK).astype(np.int32)
        table1[order1_idx] = _order_1_entry(
            symbols, was_seen, symbols == prediction.guess_one
        ).astype(np.int16)
        table2[order2_idx] = (check << _SYMBOL_BITS | symbols).astype(np.int16)
        second_last, last, decoded[step] = last, symbols, symbols

        code_offset -= scale * starts
        width = scale * lengths
        renorm_lanes = (width < 1 << RANGE_BITS).nonzero()[0]
        cursor[renorm_lanes] = read_pos = cursor[renorm_lanes] + 1
        code_offset[renorm_lanes] = (
            code_offset[renorm_lanes] << WORD_BITS | words[read_pos]
        )
        width[renorm_lanes] <<= WORD_BITS
    return decoded


def _iter_columns(matrix: np.ndarray) -> Iterator[np.ndarray]:
    # Transpose a few columns at a time: they fit in the CPU cache, whereas the whole matrix does not.
    for start in range(0, matrix.shape[1], 32):
        yield from matrix[:, start : start + 32].copy().T.astype(np.intp, order="C")


def _encode_gaps(alphabet: np.ndarray) -> bytes:
    """Delta-encode the alphabet, writing each gap as `gap // 255` bytes of 255 followed by a remainder byte."""
    escape_counts, remainders = np.divmod(np.diff(alphabet, prepend=0), 255)
    ends = np.cumsum(escape_counts + 1)
    encoded = np.full(ends[-1], 255, np.uint8)
    encoded[ends - 1] = remainders
    return encoded.tobytes()


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, bytes]:
    content = block[: -CHECKSUM.size]
    if CHECKSUM.pack(zlib.crc32(content)) != block[-CHECKSUM.size :]:
        raise CorruptBlockError("a block does not match its checksum")
    count, gap_bytes, _, checksum = BLOCK_HEADER.unpack_from(content)
    gaps = np.frombuffer(content, np.uint8, gap_bytes, BLOCK_HEADER.size)
    return (
        count,
        checksum,
        gaps.cumsum(dtype=np.uint32)[gaps < 255],
        content[BLOCK_HEADER.size + gap_bytes :],
    )
