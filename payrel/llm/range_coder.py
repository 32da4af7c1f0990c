"""An adaptive context-mixing range coder for token ids.

The distribution of the next id is a linear mixture of four components:

* order 2: the id that most recently followed the same two ids;
* order 1: bigram counts, given the previous id;
* order 0: unigram counts;
* a uniform distribution over the vocabulary, for ids that no other component predicts.

The mixture weights track how often each component was the first to contain the id. There is one
weight set per *gate*, which combines the order-2 streak of correct predictions with a confidence
grade for the order-1 counts. Each component's subrange is divided into equal-width frequency units
(*places*). An id is coded as its contiguous *run* of units in the highest order that contains it.

Every block starts from an empty model and stores its length and a CRC-32 of its ids, so it can be
decoded and verified independently. It is split into *lanes* that NumPy codes in lockstep. The lanes
share one model, which learns from all of them and stays in the CPU cache. Weights and the coder's
48-bit registers are integers stored as floats, which represent them exactly and divide faster.
"""

import math
import struct
import zlib
from collections.abc import Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np

from payrel.llm.batches import lengths_to_offsets

BLOCK_IDS = 2**21
MAX_VOCABULARY = 2**18 - 1

# Block layout: this header, each lane's digit count (2 bytes each), then the digits (3 bytes each).
_HEADER, _HEADER_BYTES = "<II", 8
_LANE_IDS, _SINGLE_LANE_IDS = 512, 4096
_RADIX = 2.0**24
_TOTAL_FREQUENCY = 2**22
# Orders 0 and 1 are recounted before these steps. Order 2 and the weights update at every step.
_RECOUNT_STEPS = frozenset([0, 2, 8, 32, *range(128, _SINGLE_LANE_IDS, 128)])
# A context's counts are scaled down to a total of about this many frequency units.
_MAX_PLACES = 2**15
# Order-2 entry layout, from the high bits: hash check, streak (up to 3), predicted id.
_SLOT_BITS = 18
_CHECK_SHIFT = 20
_ID_BITS = 18
_ID_MASK = 2**18 - 1
# Confidence grade thresholds for an order-1 context, in occurrences per four distinct successors.
_GRADES = (1, 5, 6, 8, 12, 20, 40)
_STREAKS = 4
_GATES = _STREAKS * (len(_GRADES) + 1)
_ORDER_2, _ORDER_1, _ORDER_0, _NOVEL = range(4)
# All indexes are in range, and clipping is twice as fast as bounds checking.
_take = partial(np.ndarray.take, mode="clip")


def encode_blocks(ids: np.ndarray, vocabulary: int) -> list[bytes]:
    """Encode ids below ``vocabulary`` in blocks of ``BLOCK_IDS``; the last may be shorter."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary <= MAX_VOCABULARY:
        raise ValueError(
            f"ids must lie within a vocabulary of at most {MAX_VOCABULARY:,}"
        )
    ids = np.ascontiguousarray(ids, "<i4")
    return [
        _encode_block(ids[start : start + BLOCK_IDS], vocabulary)
        for start in range(0, len(ids), BLOCK_IDS)
    ]


def decode_blocks(blocks: Sequence[bytes], vocabulary: int) -> np.ndarray:
    """Decode blocks and concatenate their ids. Raises ``ValueError`` if a block is corrupt."""
    return np.concatenate(
        [np.empty(0, "<i4"), *(_decode_block(block, vocabulary) for block in blocks)]
    )


def _encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    lanes, steps = _block_shape(len(ids))
    model = _ContextModel(lanes, steps, vocabulary)
    encoder = _RangeEncoder(lanes, steps)
    for step_ids in _blocked_transpose(
        np.pad(ids, (0, lanes * steps - len(ids))).reshape(lanes, steps)
    ):
        mixture = model.predict()
        component, run = model.counts.find_id(mixture, step_ids)
        encoder.narrow(
            *model.counts.interval(*mixture.part(component), run), mixture.total()
        )
        model.learn(mixture, component, step_ids)
    sizes, digits = encoder.finish()
    return (
        struct.pack(_HEADER, len(ids), zlib.crc32(ids))
        + sizes.astype("<u2").tobytes()
        + digits
    )


def _decode_block(block: bytes, vocabulary: int) -> np.ndarray:
    length, checksum = struct.unpack_from(_HEADER, block.ljust(_HEADER_BYTES))
    lanes, steps = _block_shape(length)
    payload_offset = _HEADER_BYTES + 2 * lanes
    if length > BLOCK_IDS or len(block) < payload_offset:
        raise ValueError("a block is damaged: its header does not fit")
    sizes = np.frombuffer(block, "<u2", lanes, _HEADER_BYTES)
    if not sizes.all() or len(block) != payload_offset + 3 * sizes.sum():
        raise ValueError("a block is damaged: its lanes do not add up to its size")
    model = _ContextModel(lanes, steps, vocabulary)
    decoder = _RangeDecoder(sizes, block[payload_offset:])
    for _ in range(steps):
        mixture = model.predict()
        target = decoder.target(mixture.total())
        component = mixture.outcome_at(target)
        edge, width = mixture.part(component)
        step_ids, run = model.counts.find_place(
            mixture, component, (target - edge) / width
        )
        decoder.narrow(*model.counts.interval(edge, width, run))
        model.learn(mixture, component, step_ids)
    ids = _blocked_transpose(model.ids[2:]).ravel()[:length].astype("<i4", copy=False)
    if zlib.crc32(ids) != checksum:
        raise ValueError("a block is damaged: its checksum does not match")
    return ids


def _block_shape(length: int) -> tuple[int, int]:
    """Return a block's number of lanes and steps per lane; any remainder is padded.

    Lanes that see the same new pattern in one step each pay its full coding cost, so short blocks
    use a few long lanes.
    """
    lanes = math.ceil(min(length / _LANE_IDS, (length / _SINGLE_LANE_IDS) ** 2)) or 1
    return lanes, math.ceil(length / lanes)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a copy of ``matrix.T``, built in chunks that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 16):
        transposed[:, start : start + 16] = matrix[start : start + 16].T
    return transposed


def _hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * 0x2F0B4C47 + second) * 0x61C88647


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint32) >> 32 - _SLOT_BITS).astype(np.intp)


class _Mixture(NamedTuple):
    """Each lane's distribution: four components bounded by five ``edges``, with unit ``widths``.

    The remaining fields hold the context that the distribution was computed from.
    """

    edges: np.ndarray
    widths: np.ndarray
    gate: np.ndarray
    last: np.ndarray
    guess: np.ndarray
    streak: np.ndarray
    slot: np.ndarray
    check: np.ndarray

    def total(self) -> np.ndarray:
        return self.edges[-1].astype(float)

    def outcome_at(self, target: np.ndarray) -> np.ndarray:
        """Return the component that contains each lane's target."""
        past_edge = (target >= self.edges[1:-1]).view(np.int8)
        return (past_edge[0] + past_edge[1] + past_edge[2]).astype(np.int32)

    def part(self, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower edge and unit width of the given component in each lane."""
        flat_idx = (component * len(component)).astype(np.intp) + np.arange(
            len(component)
        )
        return _take(self.edges, flat_idx), _take(self.widths, flat_idx)


class _FrequencyTables:
    """Cumulative frequency tables for the ids seen so far, with runs numbered in context order.

    Context 0 has a single run for the order-2 prediction. Context 1 is the uniform distribution,
    2 is order 0, and 3 + id is order 1.
    """

    def __init__(self, pairs: np.ndarray, pair_counts: np.ndarray, vocabulary: int):
        prev_ids = pairs // vocabulary
        pair_prev_ids, pair_ids = np.array(
            [prev_ids, pairs - prev_ids * vocabulary], np.int32
        )
        id_counts = np.bincount(pair_ids, pair_counts, vocabulary).astype(int)
        num_successors = np.bincount(pair_prev_ids, minlength=vocabulary)
        runs_per_context = np.append([1, vocabulary, vocabulary], num_successors)
        run_offsets = lengths_to_offsets(runs_per_context)
        ones = np.ones(1 + vocabulary, int)
        all_ids = np.arange(vocabulary, dtype=np.int32)
        counts = np.concatenate([ones, id_counts, pair_counts])
        context_totals = np.diff(lengths_to_offsets(counts)[run_offsets])
        freqs = np.ceil(
            counts / (context_totals // _MAX_PLACES + 1).repeat(runs_per_context)
        ).astype(int)
        cum_freqs = lengths_to_offsets(freqs)
        context_offsets = cum_freqs[run_offsets]
        starts = cum_freqs[:-1] - context_offsets[:-1].repeat(runs_per_context)
        scaled_totals = np.diff(context_offsets).astype(np.float32)
        grades = np.searchsorted(
            _GRADES, 4 * context_totals[3:] // np.maximum(num_successors, 1), "right"
        )

        self.order_0_places = scaled_totals[2]
        self.order_1_places = scaled_totals[3:]
        self.first_gates = (grades * _STREAKS).astype(np.int32)
        self.order_0 = freqs[run_offsets[2] : run_offsets[3]].astype(np.float32)
        self._vocabulary = vocabulary
        self._lengths = freqs
        self._pair_lasts = pair_prev_ids
        self._ids = np.concatenate([all_ids[:1], all_ids, all_ids, pair_ids])
        self._runs = np.column_stack(
            [starts.astype(np.float32), freqs.astype(np.float32)]
        )
        self._first_places = context_offsets.astype(np.int32)

    def find_id(
        self, mixture: _Mixture, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first component that contains each id, and the id's run in it."""
        hashes = _hash(mixture.last, ids)
        run, prev_ids = _take(self._pair_index, _slots(hashes), axis=0).T.copy()
        order_1_miss = (
            (prev_ids != mixture.last) | (_take(self._ids, run) != ids)
        ).astype(np.int32)
        order_0_hit = (_take(self.order_0, ids) > 0).astype(np.int32)
        order_2_miss = (mixture.guess != ids).astype(np.int32)
        run += order_1_miss * (1 + order_0_hit * self._vocabulary + ids - run)
        return order_2_miss * (1 + order_1_miss * (2 - order_0_hit)), order_2_miss * run

    def find_place(
        self, mixture: _Mixture, component: np.ndarray, cum_freq: np.ndarray
    ) -> tuple:
        """Return the id and run at a cumulative frequency within each lane's component."""
        context = (-component & 3) + (component == _ORDER_1) * mixture.last
        run = _take(
            self._run_at, _take(self._first_places, context) + cum_freq.astype(np.int32)
        )
        return _take(self._ids, run) + (component == _ORDER_2) * mixture.guess, run

    def interval(self, edge: np.ndarray, width: np.ndarray, run: np.ndarray) -> tuple:
        """Return the start and size of each run's interval in the mixed distribution."""
        start, length = _take(self._runs, run, axis=0).T
        return (edge + start * width).astype(float), (length * width).astype(float)

    @cached_property
    def _run_at(self) -> np.ndarray:
        return np.arange(len(self._lengths), dtype=np.int32).repeat(self._lengths)

    @cached_property
    def _pair_index(self) -> np.ndarray:
        """Run and context of each hash slot's most frequent pair. Others fall back to order 0."""
        first_pair_run = 1 + 2 * self._vocabulary
        slots = _slots(_hash(self._pair_lasts, self._ids[first_pair_run:]))
        max_priority = np.zeros(2**_SLOT_BITS, np.int64)
        priorities = self._lengths[first_pair_run:] << 32 | np.arange(len(slots))
        np.maximum.at(max_priority, slots, priorities)
        (top_pairs,) = (max_priority[slots] == priorities).nonzero()
        index = np.full((2**_SLOT_BITS, 2), -1, np.int32)
        index[slots[top_pairs], 0], index[slots[top_pairs], 1] = (
            first_pair_run + top_pairs,
            self._pair_lasts[top_pairs],
        )
        return index


class _ContextModel:
    """Per-block model for both encoder and decoder. ``ids`` has one row per step, from row 2."""

    def __init__(self, lanes: int, steps: int, vocabulary: int):
        self.ids = np.zeros((steps + 2, lanes), np.int32)
        self._vocabulary = vocabulary
        self._step = 0
        self._counted = 0
        # Pairs are packed as prev_id * vocabulary + id, in 32 bits if possible for faster sorting.
        self._pairs = np.empty(0, np.uint32 if vocabulary <= 2**16 else np.int64)
        self._pair_counts = np.empty(0, int)
        self._followers = np.zeros(2**_SLOT_BITS, np.int32)
        self._hits = np.ones((4, _GATES), int)

    def predict(self) -> _Mixture:
        """Return the distribution of each lane's next id."""
        if self._step in _RECOUNT_STEPS:
            self._recount()
        prev2_ids, prev_ids = self.ids[self._step : self._step + 2]
        hashes = _hash(prev2_ids, prev_ids)
        context = prev_ids.astype(np.intp)
        slot = _slots(hashes)
        check = hashes << _CHECK_SHIFT
        entry = _take(self._followers, slot) ^ check
        entry *= entry >> _CHECK_SHIFT == 0
        predicted_ids = entry & _ID_MASK
        streak = entry >> _ID_BITS
        gate = _take(self.counts.first_gates, context) + streak

        weights = self._hits * _TOTAL_FREQUENCY // self._hits.sum(axis=0)
        widths = _take(np.ceil(weights / self._places).astype(np.float32), gate, axis=1)
        order_1_totals = _take(self.counts.order_1_places, context)
        np.ceil(widths[_ORDER_1] / np.maximum(order_1_totals, 1), out=widths[_ORDER_1])
        widths[_ORDER_2] += widths[_ORDER_0] * _take(self.counts.order_0, predicted_ids)
        edges = np.empty((5, len(prev_ids)), np.float32)
        edges[0], edges[1] = 0, widths[_ORDER_2]
        np.add(edges[1], widths[_ORDER_1] * order_1_totals, out=edges[2])
        np.add(edges[2], widths[_ORDER_0] * self.counts.order_0_places, out=edges[3])
        np.add(edges[3], widths[_NOVEL] * self._vocabulary, out=edges[4])
        return _Mixture(
            edges, widths, gate, prev_ids, predicted_ids, streak, slot, check
        )

    def learn(self, mixture: _Mixture, component: np.ndarray, ids: np.ndarray) -> None:
        """Update the model with each lane's id and component. The last lane wins slot conflicts."""
        streak = 1 + (component == _ORDER_2) * np.minimum(mixture.streak, _STREAKS - 2)
        self._followers.put(
            mixture.slot, mixture.check | streak << _ID_BITS | ids, mode="clip"
        )
        flat_idx = component * _GATES + mixture.gate
        self._hits += np.bincount(flat_idx, minlength=self._hits.size).reshape(
            4, _GATES
        )
        self.ids[self._step + 2] = ids
        self._step += 1

    def _recount(self) -> None:
        """Rebuild the order-0 and order-1 tables and decay the hit counts from the old ones."""
        recent = self.ids[self._counted + 1 : self._step + 2].astype(self._pairs.dtype)
        new_pairs, counts = np.unique(
            recent[:-1] * self._vocabulary + recent[1:], return_counts=True
        )
        pairs = np.append(self._pairs, new_pairs)
        counts = np.append(self._pair_counts, counts)
        order = np.argsort(pairs, kind="stable")
        pairs, is_boundary = pairs[order], np.ones(len(pairs) + 1, bool)
        is_boundary[1:-1] = pairs[1:] != pairs[:-1]
        boundaries = np.flatnonzero(is_boundary)
        self._pairs, self._counted = pairs[boundaries[:-1]], self._step
        self._pair_counts = np.diff(lengths_to_offsets(counts[order])[boundaries])
        self.counts = _FrequencyTables(self._pairs, self._pair_counts, self._vocabulary)
        self._places = np.vstack(
            [1, 1, max(self.counts.order_0_places, 1), self._vocabulary]
        )
        self._hits = self._hits // 16 + 1


class _RangeEncoder:
    """Per-lane range encoders that emit 24-bit digits and propagate carries at the end."""

    def __init__(self, lanes: int, steps: int):
        self._low = np.zeros(lanes)
        self._range = np.full(lanes, _RADIX**2)
        self._digits = np.zeros((steps + 1, lanes), np.int32)
        self._next = np.arange(lanes)

    def narrow(self, start: np.ndarray, size: np.ndarray, total: np.ndarray) -> None:
        unit = np.floor(self._range / total)
        self._low += unit * start
        self._range = unit * size
        (renorm_lanes,) = (self._range < _RADIX).nonzero()
        low = _take(self._low, renorm_lanes)
        positions = _take(self._next, renorm_lanes)
        digits = np.floor(low / _RADIX)
        self._digits.ravel()[positions] = digits.astype(np.int32)
        self._next[renorm_lanes] = positions + len(self._low)
        self._low[renorm_lanes] = (low - digits * _RADIX) * _RADIX
        self._range[renorm_lanes] *= _RADIX

    def finish(self) -> tuple[np.ndarray, bytes]:
        """Flush the encoders and return the per-lane digit counts and all digits in lane order."""
        self._digits.ravel()[self._next] = np.ceil(self._low / _RADIX)
        sizes = self._next // len(self._low) + 1
        digits = self._digits[: sizes.max()]
        for position in range(len(digits) - 1, 0, -1):
            digits[position - 1] += digits[position] >> 24
        written = _blocked_transpose(digits)[np.arange(len(digits)) < sizes[:, None]]
        digit_bytes = [(written >> shift).astype(np.uint8) for shift in (0, 8, 16)]
        return sizes, np.column_stack(digit_bytes).tobytes()


class _RangeDecoder:
    """Per-lane range decoders. They stay in bounds on corrupt input, which the checksum detects."""

    def __init__(self, sizes: np.ndarray, payload: bytes):
        digits = (
            np.ndarray(len(payload) // 3, "<i4", payload + bytes(1), strides=3)
            & 0xFFFFFF
        )
        offsets = lengths_to_offsets(sizes)
        # Each lane reads one digit past its end, and that digit must be 0.
        self._digits = np.insert(digits, offsets[1:], 0)
        lane_starts = offsets[:-1] + np.arange(len(sizes))
        self._code = self._digits[lane_starts] * _RADIX + self._digits[lane_starts + 1]
        self._range = np.full(len(sizes), _RADIX**2)
        self._next = lane_starts + 2

    def target(self, total: np.ndarray) -> np.ndarray:
        self._unit = np.floor(self._range / total)
        self._code = np.minimum(self._code, self._unit * total - 1)
        return np.floor(self._code / self._unit).astype(np.float32)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        self._code -= self._unit * start
        self._range = self._unit * size
        (renorm_lanes,) = (self._range < _RADIX).nonzero()
        positions = _take(self._next, renorm_lanes)
        self._code[renorm_lanes] = _take(self._code, renorm_lanes) * _RADIX + _take(
            self._digits, positions
        )
        self._next[renorm_lanes] = positions + 1
        self._range[renorm_lanes] *= _RADIX
