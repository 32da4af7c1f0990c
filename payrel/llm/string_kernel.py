"""The gap-weighted subsequence kernel of Lodhi et al., and an SVM on its Nystroem approximation."""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payrel.llm.batches import lengths_to_offsets, concat_ranges, segment_sums

SUBSEQUENCE_LETTERS = 3
MOST_SKIPPED = 2
GAP_DECAY = 0.9
KERNEL_DEGREE = 3
# Longer words are scored as the sum of their overlapping chunks of this length.
CHUNK_LETTERS = 20

_CHUNK_STRIDE = 14
_WORD_BATCH_SIZE = 256


class SubsequenceKernel:
    """Similarity between words and fixed landmark words, each landmark at most one chunk long.

    Two words are similar if they share short subsequences. Words are padded with a space at each
    end, so that short words have enough of them. A subsequence may skip ``MOST_SKIPPED`` letters,
    each of which multiplies its weight by the decay, so insertions weaken a match without breaking
    it. The kernel is normalized and then raised to a power to suppress spurious matches.
    """

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        self.size = len(landmarks)
        postings = sorted(
            (code, row, gap_weight * scale)
            for rows, codes, gap_weights, scales in _iter_subsequences(landmarks)
            for row, word_codes, scale in zip(
                rows.tolist(), codes.tolist(), scales.tolist()
            )
            for code, gap_weight in zip(word_codes, gap_weights.tolist())
        )
        table = np.array(
            postings, [("code", np.int64), ("owner", np.intp), ("value", float)]
        )
        unique_codes, self._counts = np.unique(table["code"], return_counts=True)
        self._codes, self._starts = pa.array(unique_codes), lengths_to_offsets(
            self._counts
        )
        self._owners = table["owner"].copy()
        self._values = table["value"].copy()

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return self.weighted(words, None)

    def weighted(self, words: Sequence[str], weights: np.ndarray | None) -> np.ndarray:
        """Compute ``matrix(words) @ weights`` without materializing the full matrix."""
        chunk_counts = np.ones(len(words), np.int64)
        chunks = list(words)
        for i in np.flatnonzero(np.fromiter(map(len, words), int) > CHUNK_LETTERS):
            word_chunks = stretches_of(words[i])
            chunks[i], chunk_counts[i] = word_chunks[0], len(word_chunks)
            chunks += word_chunks[1:]
        result = np.zeros((len(chunks), self.size)[: 1 + (weights is None)], np.float32)
        for rows, codes, gap_weights, scales in _iter_subsequences(chunks):
            # Repeated multiplication is much faster than NumPy's general power function.
            similarity = math.prod(
                [self._products(codes, gap_weights) * scales[:, None]] * KERNEL_DEGREE
            )
            result[rows] = similarity if weights is None else similarity @ weights
        return result[: len(words)] + segment_sums(
            result[len(words) :], lengths_to_offsets(chunk_counts - 1)
        )

    def _products(self, codes: np.ndarray, gap_weights: np.ndarray) -> np.ndarray:
        """Compute inner products with the landmarks, using an inverted index of subsequences."""
        matches = pc.index_in(codes.ravel(), self._codes)
        positions = pc.indices_nonzero(matches.is_valid()).to_numpy().astype(np.int32)
        matches = matches.drop_null().to_numpy().astype(np.intp)
        rows = positions // len(gap_weights)
        counts = self._counts[matches]
        postings = concat_ranges(self._starts[matches], counts)
        flat_indices = (rows * self.size).repeat(counts) + self._owners[postings]
        values = (
            gap_weights[positions - rows * len(gap_weights)].repeat(counts)
            * self._values[postings]
        )
        return np.bincount(flat_indices, values, len(codes) * self.size).reshape(
            len(codes), self.size
        )


def nystroem_map(gram: np.ndarray) -> np.ndarray:
    """Return the landmark Gram matrix's inverse square root, mapping similarities to features."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(float))
    above_tolerance = eigenvalues > 1e-5
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method and return its weights and bias.

    Labels must be -1 or +1.
    """
    design = np.column_stack([features, np.ones(len(features), features.dtype)])
    weights = np.zeros(design.shape[1], features.dtype)

    def loss(candidate: np.ndarray) -> float:
        return (
            candidate @ candidate
            + cost * np.square(np.maximum(1 - labels * (design @ candidate), 0)).sum()
        )

    for _ in range(50):
        is_support = labels * (design @ weights) < 1
        support_vectors = design[is_support]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / cost
        step = np.linalg.solve(hessian, labels[is_support] @ support_vectors) - weights
        candidates = [
            (weights + step / 2**halvings).astype(weights.dtype)
            for halvings in range(5)
        ]
        best = min(candidates, key=loss)
        if loss(best) >= loss(weights) * (1 - 1e-4):
            break
        weights = best
    return weights[:-1], float(weights[-1])


def stretches_of(word: str) -> list[str]:
    """Split a word into overlapping chunks. Words up to ``CHUNK_LETTERS`` long form one chunk."""
    starts = range(0, max(len(word) - CHUNK_LETTERS, 0) + _CHUNK_STRIDE, _CHUNK_STRIDE)
    return [word[start : start + CHUNK_LETTERS] for start in starts]


def _iter_subsequences(words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, subsequence codes, per-column gap weights and per-word normalization
    factors for batches of equal-length words. Skips words shorter than ``SUBSEQUENCE_LETTERS``.
    """
    lengths = np.fromiter(map(len, words), np.int64)
    code_points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    starts = lengths_to_offsets(lengths + 1)
    for length in np.unique(lengths[lengths >= SUBSEQUENCE_LETTERS]).tolist():
        indices, gap_weights = _subsequence_indices(length + 2)
        (all_rows,) = (lengths == length).nonzero()
        for batch_start in range(0, len(all_rows), _WORD_BATCH_SIZE):
            rows = all_rows[batch_start : batch_start + _WORD_BATCH_SIZE]
            padded_words = code_points[
                starts[rows, None] + np.arange(length + 2)
            ].astype(np.int64)
            codes = sum(
                (padded_words << 21 * i).take(positions, axis=1)
                for i, positions in enumerate(indices)
            )
            yield rows, codes, gap_weights, _self_inner_products(
                codes, gap_weights
            ) ** -0.5


def _subsequence_indices(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices (one column each) and weights of subsequences of ``length`` letters."""
    patterns = combinations(
        range(1, SUBSEQUENCE_LETTERS + MOST_SKIPPED), SUBSEQUENCE_LETTERS - 1
    )
    indices = np.vstack(
        [
            np.arange(length - offsets[-1])[:, None] + (0, *offsets)
            for offsets in patterns
        ]
    ).T
    return indices, GAP_DECAY ** (indices[-1] - indices[0] + 1 - SUBSEQUENCE_LETTERS)


def _self_inner_products(codes: np.ndarray, gap_weights: np.ndarray) -> np.ndarray:
    """Compute each word's squared norm, summing the weights of repeated subsequences first."""
    order = np.argsort(codes, axis=1)
    starts = np.flatnonzero(np.diff(np.take_along_axis(codes, order, 1), prepend=-1))
    return np.bincount(
        starts // len(gap_weights),
        np.add.reduceat(gap_weights[order].ravel(), starts) ** 2,
    )
