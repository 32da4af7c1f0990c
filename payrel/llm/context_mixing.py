"""A byte-level context-mixing language model, in the style of the PAQ compressors.

* **Predictors.** For each order, the preceding bytes and the known bits of the current byte are
  hashed to a slot that counts how often the next bit was 0 or 1.
* **Mixer.** The predictors' logits are combined in a weighted sum. A gate selects the weight set
  from the highest order that has observations, and from how many it has.
* **Refiner.** An adaptive map, interpolated over the mixed logits, corrects them for each
  partial byte.

The mixer and refiner are trained online by mini-batch gradient descent. Shards are trained in
parallel and their parameters averaged. A prediction depends only on its *n-gram*, a byte with its
longest context, so identical n-grams are counted first and then trained on or scored once.

Each text is scored from that trained state, with a final stage that adapts to the text byte by
byte; see ``match_model``.

Texts are normalised to words separated by single spaces, with A to Z lowercased, followed by an
end-of-text marker.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64

from payrel.llm.batches import (
    buffers,
    to_list_array,
    split_lowercase_words,
    iter_slices,
    spans,
    segment_sums,
)
from payrel.llm.match_model import CONTEXT_BYTES, compute_adapted_costs
from payrel.llm.texts import text_or_empty
from payrel.workspace import stage_to_parquet

ORDERS = (1, 2, 3, 4, 5)
TABLE_BITS = 24
MAX_TRAINING_NGRAMS = 150_000
SCORES_SCHEMA = "score double, bits_per_byte double"

_END_OF_TEXT = "\n"
_SLICE_BYTES = 4 * 2**20
_ADAPTATION_BATCH_SIZE = 2**15
_NGRAM_BATCH_SIZE = 2048
_NGRAMS_PER_STEP = 256
_LEARNING_RATE = 0.05
_PAGE_BITS = 18
_MAX_LOGIT = 12
_NUM_KNOTS = 2 * _MAX_LOGIT + 2
_NUM_CONFIDENCE_LEVELS = 8
# Quantisation levels for one-byte counts: exact for small counts, then geometrically spaced.
_LEVELS = np.concatenate([np.arange(32), 32 * 1.13 ** np.arange(224)])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the predictors' broadcast slot table and the mixer and refiner parameters."""

    orders: tuple[int, ...]
    slots: Broadcast
    parameters: np.ndarray

    def score(self, text: Column) -> Column:
        """Return a struct of the full text's log10 probability (``score``) and ``bits_per_byte``.

        The end-of-text marker counts as a byte; null and empty texts consist of just that marker.
        Adaptation is reset for each text, so identical texts always get the same score. A task
        processes a few megabytes of texts at a time, or a single longer text in full.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.network().scores, batches)

        return arrow_udf(score_batches, f"struct<{SCORES_SCHEMA}>")(text_or_empty(text))

    def network(self) -> "Network":
        """Build a ``Network`` for scoring Arrow arrays inside a task."""
        return Network(self.orders, self.slots.value, self.parameters)


def train(
    docs: DataFrame, orders: Sequence[int] = ORDERS, table_bits: int = TABLE_BITS
) -> LanguageModel:
    """Train on the full ``text`` of every row, including duplicates. Other columns are ignored.

    The model uses ``2 ** table_bits`` two-byte slots regardless of corpus size, which bounds the
    data collected and broadcast. A model trained on empty input scores eight bits per byte.
    """
    orders = tuple(sorted(orders))
    if not 0 <= orders[0] <= orders[-1] <= 6 or not _PAGE_BITS <= table_bits <= 30:
        raise ValueError(
            f"orders run from 0 to 6, and table_bits from {_PAGE_BITS} to 30"
        )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in batches:
            ngram_chunks = (
                extract_ngrams(texts[rows], orders[-1])[0]
                for rows in iter_slices(texts, _SLICE_BYTES)
            )
            chunk_counts = [
                np.unique(chunk, return_counts=True) for chunk in ngram_chunks
            ]
            if chunk_counts:
                yield pa.record_batch(
                    _sum_by_key(*np.concatenate(chunk_counts, axis=1)),
                    ["gram", "count"],
                )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_ngrams, "gram long, count long"
    )
    ngram_counts = stage_to_parquet(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    num_shards = max(math.ceil(ngram_counts.count() / MAX_TRAINING_NGRAMS), 1)
    shards = ngram_counts.withColumn("learner", pmod(xxhash64("gram"), lit(num_shards)))
    shards = shards.repartition(4 * num_shards, "learner").groupBy("learner")
    slots = _build_slot_table(shards, orders, table_bits, salts=math.isqrt(num_shards))
    slots = docs.sparkSession.sparkContext.broadcast(slots)
    parameters = initial_parameters(len(orders))

    def train_shard(shard: pa.Table) -> pa.Table:
        network = Network(orders, slots.value, parameters)
        sorted_shard = shard.sort_by("gram")
        gradient_norms = network.learn(
            sorted_shard["gram"].to_numpy(), sorted_shard["count"].to_numpy()
        )
        (indices,) = gradient_norms.nonzero()
        values = network.parameters[indices].astype(float)
        return pa.table(
            {"place": indices, "value": values, "evidence": gradient_norms[indices]}
        )

    shard_parameters = shards.applyInArrow(
        train_shard, "place long, value double, evidence double"
    )
    means = (
        shard_parameters.groupBy("place")
        .agg(expr("sum(value * evidence) / sum(evidence)"))
        .toArrow()
    )
    parameters[means[0].to_numpy()] = means[1].to_numpy()
    return LanguageModel(orders, slots, parameters)


def initial_parameters(num_predictors: int) -> np.ndarray:
    """Return uniform mixer weights for every gate, followed by all-zero refiner corrections."""
    mixer = np.full(
        num_predictors * (num_predictors * _NUM_CONFIDENCE_LEVELS), 1 / num_predictors
    )
    return np.concatenate([mixer, np.zeros(256 * _NUM_KNOTS)]).astype(np.float32)


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams packed into longs, and the offsets of each text's n-grams.

    The lowest byte is the prediction target, and the bytes above it are its ``order`` predecessors.
    """
    words, word_offsets = split_lowercase_words(texts)
    normalised = pc.binary_join(to_list_array(word_offsets, words), " ")
    data, offsets = buffers(
        pc.binary_join_element_wise(_END_OF_TEXT * 7, normalised, _END_OF_TEXT, "")
    )
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    within_text = np.ones(len(windows), bool)
    within_text[offsets[1:-1, None] - np.arange(1, 8)] = False
    ngrams = windows[within_text].byteswap(inplace=True).view(np.int64)
    ngrams &= 256 ** (order + 1) - 1
    return ngrams, offsets - 7 * np.arange(len(offsets))


class Network:
    """The predictors, mixer and refiner. Array axes are ordered (predictor, bit, n-gram)."""

    def __init__(
        self, orders: Sequence[int], slots: np.ndarray, parameters: np.ndarray
    ):
        self._orders = orders
        self._slots = slots
        self.parameters = parameters.copy()
        self._mixer = self.parameters[: -256 * _NUM_KNOTS].reshape(len(orders), -1)
        self._refiner = self.parameters[-256 * _NUM_KNOTS :]
        ones = np.repeat(_LEVELS, 256)
        zeros = np.tile(_LEVELS, 256)
        self._odds = np.log((ones + 0.25) / (zeros + 0.25)).astype(np.float32)
        confidence = np.searchsorted([1, 2, 3, 6, 16, 64, 512], ones + zeros, "right")
        gate_offsets = _NUM_CONFIDENCE_LEVELS * np.arange(len(orders))[:, None]
        self._gates = ((gate_offsets + confidence) * (confidence > 0)).astype(np.uint8)

    def scores(self, texts: pa.Array) -> pa.StructArray:
        """Score each text, returning structs that match ``SCORES_SCHEMA``."""
        chunk_costs = [
            self.text_costs(texts[rows]) for rows in iter_slices(texts, _SLICE_BYTES)
        ]
        nats, byte_counts = np.concatenate([np.empty((2, 0)), *chunk_costs], axis=1)
        metrics = [-nats / math.log(10), nats / math.log(2) / byte_counts]
        return pa.StructArray.from_arrays(metrics, ["score", "bits_per_byte"])

    def text_costs(self, texts: pa.Array) -> np.ndarray:
        """Return a two-row array: each text's cost in nats, and its byte count."""
        ngrams, offsets = extract_ngrams(texts, CONTEXT_BYTES)
        encoded = pa.array(
            ngrams & 256 ** (self._orders[-1] + 1) - 1
        ).dictionary_encode()
        costs = np.array(
            pc.take(self.gram_costs(encoded.dictionary.to_numpy()), encoded.indices)
        )
        total_costs = np.empty(len(texts))
        for rows in spans(offsets, _ADAPTATION_BATCH_SIZE):
            batch = slice(offsets[rows.start], offsets[rows.stop])
            bounds = offsets[rows.start : rows.stop + 1] - batch.start
            total_costs[rows] = segment_sums(
                compute_adapted_costs(ngrams[batch], bounds, costs[batch]), bounds
            )
        return np.array([total_costs, np.diff(offsets)])

    def gram_costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood of each n-gram's target byte, in nats."""
        costs = np.empty(len(ngrams), np.float32)
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            batch = slice(start, start + _NGRAM_BATCH_SIZE)
            slot_indices, partial_bytes, bits = _compute_bit_contexts(
                ngrams[batch], self._orders, len(self._slots)
            )
            mixed_logits = self._mix(self._slots.take(slot_indices))[0]
            logits = self._refine(mixed_logits, partial_bytes)[0]
            costs[batch] = sum(
                np.log1p(np.exp(logits * (1 - 2 * bits.astype(np.float32))))
            )
        return costs

    def learn(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Run one shuffled AdaGrad epoch and return each parameter's accumulated gradient norm."""
        squared_gradients = np.zeros(len(self.parameters))
        permutation = np.random.default_rng(0).permutation(len(ngrams))
        weight_offsets = (
            self._mixer.shape[1] * np.arange(len(self._orders))[:, None, None]
        )
        for start in range(0, len(ngrams), _NGRAMS_PER_STEP):
            batch = permutation[start : start + _NGRAMS_PER_STEP]
            slot_indices, partial_bytes, bits = _compute_bit_contexts(
                ngrams[batch], self._orders, len(self._slots)
            )
            states = self._slots.take(slot_indices)
            # Leave-one-out: the slot counts include this bit, so subtract it to mimic unseen text.
            states -= ((states >> 8 * bits & 255 <= 32) << 8 * bits).astype(np.uint16)
            mixed_logits, inputs, gate = self._mix(states)
            logits, knot, upper_weight = self._refine(mixed_logits, partial_bytes)
            mixer_error, final_error = (
                (bits - _sigmoid(x)) * counts[batch] for x in (mixed_logits, logits)
            )
            knot = knot + self._mixer.size
            parameter_indices = np.concatenate(
                [weight_offsets + gate, [knot, knot + 1]]
            )
            gradient_terms = np.concatenate(
                [mixer_error * inputs, final_error * [1 - upper_weight, upper_weight]]
            )
            gradient = np.bincount(
                parameter_indices.ravel(), gradient_terms.ravel(), len(self.parameters)
            )
            squared_gradients += gradient**2
            self.parameters += (
                _LEARNING_RATE * gradient / np.sqrt(squared_gradients + 1)
            )
        return np.sqrt(squared_gradients)

    def _mix(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        states = states.astype(np.intp)
        gates = [table.take(state) for table, state in zip(self._gates, states)]
        gate = np.maximum.reduce(gates).astype(np.intp)
        inputs = self._odds.take(states)
        mixed_logits = sum(self._mixer.take(gate, axis=1) * inputs)
        return mixed_logits.clip(-_MAX_LOGIT, _MAX_LOGIT), inputs, gate

    def _refine(
        self, logits: np.ndarray, partial_bytes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        lower = np.floor(logits)
        knot = (lower + _MAX_LOGIT).astype(np.intp) + partial_bytes * _NUM_KNOTS
        upper_weight = logits - lower
        correction = (
            self._refiner.take(knot) * (1 - upper_weight)
            + self._refiner[1:].take(knot) * upper_weight
        )
        return logits + correction, knot, upper_weight


def _compute_bit_contexts(
    ngrams: np.ndarray, orders: Sequence[int], num_slots: int
) -> tuple[np.ndarray, ...]:
    """Return the slot indices, preceding bits and value for each bit of each n-gram's target byte.

    Each context and nibble hash to a cache line of 16 slots, so eight bits cost two cache misses.
    """
    with_sentinel = (ngrams & 255 | 256).astype(np.int32)
    partial_bytes = with_sentinel >> np.arange(8, 0, -1, dtype=np.int32)[:, None]
    bits = with_sentinel >> np.arange(7, -1, -1, dtype=np.int32)[:, None] & 1
    contexts = np.array(
        [(ngrams >> 8 & 256**order - 1) << 3 | order for order in orders]
    )
    hashes = (contexts[:, None] << 5 | partial_bytes[::4]) * 0x2545F4914F6CDD1D
    line_starts = ((hashes ^ hashes >> 29) * 0x61C8864680B583EB >> 32) & num_slots - 16
    nibbles = np.array([with_sentinel >> 4, with_sentinel & 15 | 16])
    slot_offsets = nibbles[:, None] >> np.arange(4, 0, -1)[:, None]
    return (
        (line_starts[:, :, None] + slot_offsets).reshape(len(orders), 8, -1),
        partial_bytes,
        bits,
    )


def _build_slot_table(
    shards: GroupedData, orders: Sequence[int], table_bits: int, salts: int
) -> np.ndarray:
    """Count the bits of all n-grams by slot, using a two-stage salted aggregation for each page."""
    pages = np.arange(2 ** (table_bits - _PAGE_BITS) + 1)

    def count_bits(shard: pa.Table) -> pa.Table:
        ngrams = shard["gram"].to_numpy()
        counts = shard["count"].to_numpy()
        tables = []
        for order in orders:
            (slot_indices,), _, bits = _compute_bit_contexts(
                ngrams, [order], 2**table_bits
            )
            cells, totals = _sum_by_key(
                (2 * slot_indices + bits).ravel(), np.tile(counts, 8)
            )
            page_offsets = np.searchsorted(cells, pages << _PAGE_BITS + 1)
            page_cells = to_list_array(
                page_offsets, cells.astype(np.int32) % 2 ** (_PAGE_BITS + 1)
            )
            tables.append(
                pa.table(
                    [pages[:-1], page_cells, to_list_array(page_offsets, totals)],
                    columns,
                )
            )
        return pa.concat_tables(tables)

    def sum_page_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 ** (_PAGE_BITS + 1))
        for page, cells, counts, *_ in batches:
            totals += np.bincount(cells.flatten(), counts.flatten(), len(totals))
        nonzero_cells = np.flatnonzero(totals).astype(np.int32)
        arrays = nonzero_cells, totals[nonzero_cells].astype(np.int64)
        yield pa.record_batch(
            [
                page[:1],
                *(to_list_array([0, len(nonzero_cells)], array) for array in arrays),
            ],
            columns,
        )

    def quantise_page_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ((page, cells, counts),) = sum_page_counts(batches)
        levels = np.zeros(2 ** (_PAGE_BITS + 1), np.uint8)
        levels[cells.values] = np.searchsorted(
            (_LEVELS[1:] + _LEVELS[:-1]) / 2, counts.values
        )
        yield pa.record_batch({"page": page, "levels": [levels.tobytes()]})

    columns = ["page", "cells", "counts"]
    schema = "page long, cells array<int>, counts array<long>"
    partial_counts = shards.applyInArrow(count_bits, schema)
    salted_counts = partial_counts.withColumn(
        "salt", pmod(xxhash64("cells"), lit(salts))
    )
    subtotals = salted_counts.groupBy("page", "salt").applyInArrow(
        sum_page_counts, schema
    )
    page_levels = subtotals.groupBy("page").applyInArrow(
        quantise_page_counts, "page long, levels binary"
    )
    slots = np.zeros((len(pages) - 1, 2**_PAGE_BITS), "<u2")
    for page, levels in page_levels.collect():
        slots[page] = np.frombuffer(levels, "<u2")
    return slots.ravel()


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    sort_order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[sort_order], prepend=-1))
    return [
        keys[sort_order[group_starts]],
        np.add.reduceat(counts[sort_order], group_starts),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
