"""Adapt a language model's predictions to each text with an online match model.

The match model is reset for each text. It stores the byte that last followed each hashed context
and makes a binary prediction: whether that byte repeats. An adaptive calibrator, initially neutral,
corrects the trained model's log odds for this event. It is gated by the current match length and
compares the observed number of repeats with the number the model expected.

Every update is a prefix sum, so the computation is vectorized over all bytes in a batch of texts
and gives exactly the same results as processing each text sequentially.
"""

import numpy as np

CONTEXT_BYTES = 6
# Minimum match length for each gate. One additional gate covers the no-match case.
MATCH_LENGTHS = (1, 3, 8, 24)
# Pseudocount added to both the observed and expected counts of hits and misses.
PRIOR = 0.5
# Sum expectations in fixed point so that a text's sums do not depend on its position in the batch.
_FIXED_POINT_SCALE = 2**30


def compute_adapted_costs(
    ngrams: np.ndarray, offsets: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return each byte's adapted cost in nats, given the base model's ``costs``.

    The base model's contexts must be no longer than ``CONTEXT_BYTES``. ``ngrams`` packs each byte in
    the low bits, below its ``CONTEXT_BYTES`` preceding bytes. Texts start at ``offsets``.
    """
    text_ids = np.arange(len(offsets) - 1, dtype=np.int32).repeat(np.diff(offsets))
    positions, prev_positions = _find_previous_occurrences(ngrams >> 8, text_ids)
    hits = ngrams[positions] == ngrams[prev_positions]
    gates = np.searchsorted(
        MATCH_LENGTHS, _match_lengths(positions, hits), "right"
    ).astype(np.uint8)

    gate_order = np.argsort(gates, kind="stable")
    positions = positions[gate_order]
    prev_positions = prev_positions[gate_order]
    hits = hits[gate_order]
    is_group_start = (
        np.diff(
            gates[gate_order] * np.int64(len(offsets)) + text_ids[positions], prepend=-1
        )
        != 0
    )
    indices = np.arange(len(positions))
    group_starts = np.maximum.accumulate(indices * is_group_start)

    def sum_preceding_in_group(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[group_starts]

    hit_probs = np.exp(-costs[prev_positions].astype(float))
    trials = indices - group_starts
    observed_hits = sum_preceding_in_group(hits)
    expected_hits = (
        sum_preceding_in_group(np.rint(hit_probs * _FIXED_POINT_SCALE).astype(np.int64))
        / _FIXED_POINT_SCALE
    )
    hit_ratio = (observed_hits + PRIOR) / (expected_hits + PRIOR)
    miss_ratio = (trials - observed_hits + PRIOR) / (trials - expected_hits + PRIOR)
    normalizer = hit_probs * hit_ratio + (1 - hit_probs) * miss_ratio
    adapted_costs = costs.astype(float)
    adapted_costs[positions] += np.log(
        normalizer / np.where(hits, hit_ratio, miss_ratio)
    )
    return adapted_costs


def _find_previous_occurrences(
    contexts: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of contexts repeated within a text, and each one's previous position."""
    keys = contexts * 0x2545F4914F6CDD1D & -(2**32) | np.arange(len(contexts))
    keys.sort()
    (hash_matches,) = ((keys[1:] ^ keys[:-1]) >> 32 == 0).nonzero()
    last_seen = np.full(len(keys), -1, np.int32)
    last_seen[keys[hash_matches + 1].astype(np.int32)] = keys[hash_matches].astype(
        np.int32
    )
    (positions,) = (last_seen >= 0).nonzero()
    prev_positions = last_seen[positions]
    is_match = (text_ids[positions] == text_ids[prev_positions]) & (
        contexts[positions] == contexts[prev_positions]
    )
    return positions[is_match], prev_positions[is_match]


def _match_lengths(positions: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Count the consecutive correctly predicted bytes immediately before each position."""
    extends_match = np.zeros(len(positions), bool)
    extends_match[1:] = hits[:-1] & (np.diff(positions) == 1)
    indices = np.arange(len(positions))
    return indices - np.maximum.accumulate(indices * ~extends_match)
