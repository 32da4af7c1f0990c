"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the subsequence kernel over their word pairs, so
misspelled insults still match. A Nystroem approximation with a few hundred landmark words makes the
model linear: each distinct word gets a weight, and a sentence's margin sums its word weights.

Spaces can split an insult into *fragments*: words too short for the kernel, or substrings of a
landmark that is toxic on its own. Adjacent fragments are therefore also scored as one joined word,
and the largest gain of a joined word over its fragments is added to the sentence's margin. Joined
words that score as toxic but occur in clean texts become hard negatives for a second fit.

Labels can apply to sentences or to longer texts. Every sentence of a clean text is a negative
example. In a toxic text, the positive examples are the sentences containing a *toxic candidate*: a
word that, together with others sharing its stem, is far more common in toxic texts. Candidates are
only used to select examples and landmarks. Finally, a logistic calibration maps a text's margins
and length to a probability.
"""

import random
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import combinations, compress, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, broadcast, col, desc, xxhash64

from payrel.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    get_or_compute,
    iter_slices,
    to_python_strings,
    segment_sums,
    create_worker_cache,
)
from payrel.llm.sentences import (
    Sentences,
    chunk_words,
    joins,
    split_sentences,
    split_sentences_with_duplicates,
    deduplicate_words,
)
from payrel.llm.string_kernel import (
    CHUNK_LETTERS,
    SUBSEQUENCE_LETTERS,
    SubsequenceKernel,
    fit_svm,
    nystroem_map,
)
from payrel.llm.suspects import find_toxic_candidates
from payrel.llm.texts import text_or_empty
from payrel.workspace import stage_to_parquet

TEXTS_PER_LABEL = 4_000
SENTENCES_PER_KIND = 6_000
NUM_LANDMARKS = 256
# Cap on a sentence's margin. The SVM scores obfuscated insults at 1 and plain ones far higher.
FULL_MARGIN = 1.5

_SVM_COST = 50.0
_SLICE_BYTES = 3 * 2**20
# Placeholder for an inserted letter in a landmark; never occurs in a real word.
_GAP_MARKER = "*"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM (landmark weights and bias) and its logistic calibration coefficients."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float
    memo: Broadcast
    curve: Sequence[float] = (0.0, 0.0, 0.0)

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic, or 0 if it is null or has no words."""

        def score_texts(texts: pa.Array) -> pa.Array:
            features = self.evidence(texts)
            return pa.array((features[:, 1] > 0) / (1 + np.exp(-features @ self.curve)))

        return arrow_udf(score_texts, "double")(text_or_empty(text))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: log1p of summed clipped margins, log1p of length, and 1."""
        features = [np.empty((0, 3))]
        for row_slice in iter_slices(texts, _SLICE_BYTES):
            sentences = split_sentences_with_duplicates(texts[row_slice])
            deduped = deduplicate_words(sentences)
            margins = self.margins(deduped.words, deduped.starts) + self._join_gains(
                sentences
            )
            margin_sums = segment_sums(
                margins.clip(0, FULL_MARGIN), deduped.text_starts
            )
            word_counts = np.diff(deduped.starts[deduped.text_starts])
            features.append(
                np.column_stack(
                    [
                        np.log1p(margin_sums),
                        np.log1p(word_counts),
                        np.ones(len(word_counts)),
                    ]
                )
            )
        return np.concatenate(features)

    def margins(self, words: pa.DictionaryArray, offsets: np.ndarray) -> np.ndarray:
        """Return the SVM decision value for each sentence; positive values mean toxic."""
        weights = self._weigh(words.dictionary)[words.indices.to_numpy()]
        return segment_sums(weights, offsets, np.float64) + self.bias

    def _weigh(self, words: pa.Array) -> np.ndarray:
        # Deduplicate first: different fragments can form the same word, and cache keys must be unique.
        encoded = words.dictionary_encode()
        weights = get_or_compute(
            self.memo.value,
            encoded.dictionary,
            lambda new_words: pa.array(
                self.kernel.weighted(to_python_strings(new_words), self.weights)
            ),
        )
        return weights.take(encoded.indices).to_numpy()

    def weighed_joins(self, sentences: Sentences) -> Iterator[tuple]:
        """Yield batches of start positions, joined words and their gains over the fragments."""
        vocabulary = sentences.words.dictionary
        word_ids = sentences.words.indices.to_numpy()
        is_short = pc.utf8_length(vocabulary).to_numpy() < SUBSEQUENCE_LETTERS
        is_fragment = is_short | np.array(
            pc.is_in(vocabulary, self._insult_parts), bool
        )
        fragment_weights = np.zeros(len(vocabulary))
        fragment_weights[is_fragment] = self._weigh(
            vocabulary.filter(is_fragment)
        ).clip(0)
        for starts, num_fragments, joined in joins(
            sentences, is_fragment, CHUNK_LETTERS
        ):
            weights = self._weigh(joined.dictionary)[joined.indices.to_numpy()]
            fragment_sums = sum(
                fragment_weights[word_ids[starts + offset]]
                for offset in range(num_fragments)
            )
            yield starts, joined, weights - fragment_sums

    def _join_gains(self, sentences: Sentences) -> np.ndarray:
        """Return the largest gain among the joined words starting in each sentence, or 0."""
        max_gains = np.zeros(len(sentences.starts) - 1)
        for starts, _, gains in self.weighed_joins(sentences):
            np.maximum.at(
                max_gains, np.searchsorted(sentences.starts, starts, "right") - 1, gains
            )
        return max_gains

    @cached_property
    def _insult_parts(self) -> pa.Array:
        landmarks = self.kernel.landmarks
        insults = compress(
            landmarks, self.kernel.weighted(landmarks, self.weights) > -self.bias
        )
        substrings = {
            insult[start:end]
            for insult in insults
            for start, end in combinations(range(len(insult) + 1), 2)
            if end - start < len(insult)
        }
        return pa.array(sorted(substrings), pa.string())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, preserving all columns.

    Null and empty texts are kept, duplicate rows get the same result, and empty input returns no
    rows. Each task processes a few megabytes of text at a time; a longer text is processed whole.
    """
    return docs.where(model.score(col("text")) < threshold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_per_label: int = TEXTS_PER_LABEL
) -> DataFrame:
    """Return ``text, toxic`` for a deterministic sample of up to ``max_per_label`` ids per label.

    Null ids and labels are skipped. An id with both labels is treated as toxic.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = _stratified_sample(
        doc_labels, [col("toxic"), ~col("toxic")], "doc_id", max_per_label
    )
    texts = docs.select("doc_id", "text")
    return texts.join(broadcast(sampled_labels), "doc_id").select("text", "toxic")


def train(
    examples: DataFrame,
    num_landmarks: int = NUM_LANDMARKS,
    sample_size: int = SENTENCES_PER_KIND,
) -> ToxicityModel:
    """Train a toxicity model on rows of ``text, toxic``; other columns are ignored.

    The SVM is fitted on up to ``sample_size`` sentences from each of four groups: toxic sentences,
    the most similar clean sentences (hard negatives), other clean sentences, and false-positive
    joined words. The same limit applies to the candidate words that select the toxic sentences and
    to the texts per label used for calibration. Null labels are skipped and texts are deduplicated.
    Without toxic examples, the model classifies nothing as toxic.
    """
    spark = examples.sparkSession
    is_toxic = col("toxic")
    labelled = examples.select(text_or_empty().alias("text"), is_toxic.cast("boolean"))
    texts = stage_to_parquet(
        labelled.dropna().distinct().coalesce(spark.sparkContext.defaultParallelism)
    )
    texts = texts.withColumn("lot", xxhash64("text"))
    sentences = texts.mapInArrow(
        _split, "words array<string>, toxic boolean, lot long, alone boolean"
    )
    sentences = stage_to_parquet(sentences)
    candidates = find_toxic_candidates(sentences, sample_size)
    toxic_words = candidates[: num_landmarks // 2]
    scored = stage_to_parquet(
        _score_labelled_sentences(sentences, candidates, toxic_words)
    )
    positives, negatives = (
        [
            row.words
            for row in _stratified_sample(
                scored, [stratum], "words", sample_size
            ).collect()
        ]
        for stratum in (is_toxic, ~is_toxic)
    )
    hard_negatives = (
        scored.where(~is_toxic).orderBy(desc("resemblance"), "words").limit(sample_size)
    )
    hard_negatives = [row.words for row in hard_negatives.collect()]
    svm_params = _fit_kernel_svm(
        positives, hard_negatives, negatives, toxic_words, num_landmarks
    )
    model = ToxicityModel(*svm_params, create_worker_cache(spark))
    if false_positives := _toxic_joins(model, texts.where(~is_toxic), sample_size):
        svm_params = _fit_kernel_svm(
            positives,
            hard_negatives + false_positives,
            negatives,
            toxic_words,
            num_landmarks,
        )
        model = ToxicityModel(*svm_params, create_worker_cache(spark))

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_list_array(
                3 * np.arange(len(batch) + 1), model.evidence(batch["text"]).ravel()
            )
            yield batch.set_column(0, "evidence", features)

    calibration_set = texts.mapInArrow(
        extract_features, "evidence array<double>, toxic boolean, lot long"
    )
    calibration_set = _stratified_sample(
        stage_to_parquet(calibration_set), [is_toxic, ~is_toxic], "lot", sample_size
    )
    return replace(model, curve=_fit_calibration(sorted(calibration_set.collect())))


def _stratified_sample(
    df: DataFrame, strata: Sequence[Column], key: str, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest key hashes from each stratum."""
    samples = (
        df.where(stratum).orderBy(xxhash64(key)).limit(sample_size)
        for stratum in strata
    )
    return reduce(DataFrame.union, samples)


def _split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode texts into one row per sentence, with the text's label and a single-sentence flag."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            words, offsets, text_offsets = chunk_words(
                split_sentences(batch["text"][row_slice])
            )
            counts = np.diff(text_offsets)
            labels = (
                batch[row_slice]
                .drop_columns("text")
                .take(np.arange(len(counts)).repeat(counts))
            )
            labelled = labels.add_column(
                0, "words", to_list_array(offsets, words.dictionary_decode())
            )
            yield labelled.append_column("alone", pa.array(counts.repeat(counts) == 1))


def _score_labelled_sentences(
    sentences: DataFrame, candidates: Sequence[str], toxic_words: Sequence[str]
) -> DataFrame:
    """Return sentences with a known label and their similarity (``resemblance``) to toxic words."""
    kernel = SubsequenceKernel(toxic_words)
    feature_map = nystroem_map(kernel.matrix(toxic_words))
    similarity_model = ToxicityModel(
        kernel,
        feature_map @ feature_map.sum(axis=0),
        0.0,
        create_worker_cache(sentences.sparkSession),
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"].flatten()
            offsets = lengths_to_offsets(batch["words"].value_lengths())
            has_candidate = segment_sums(
                np.array(pc.is_in(words, pa.array(candidates, pa.string()))), offsets
            )
            similarity = similarity_model.margins(
                words.dictionary_encode(), offsets
            ).round(3)
            has_known_label = (
                has_candidate | np.array(batch["alone"]) | ~np.array(batch["toxic"])
            )
            scored = batch.select(["words", "toxic"]).append_column(
                "resemblance", similarity
            )
            yield scored.filter(has_known_label)

    return sentences.mapInArrow(
        score_batches, "words array<string>, toxic boolean, resemblance double"
    )


def _toxic_joins(model: ToxicityModel, texts: DataFrame, limit: int) -> list[list[str]]:
    """Return the highest-gain joined words classified as toxic, each as a one-word sentence."""

    def find_toxic_joined_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                for _, joined, gains in model.weighed_joins(
                    split_sentences_with_duplicates(batch["text"][row_slice])
                ):
                    scored = pa.record_batch(
                        {"word": joined.dictionary_decode(), "gain": gains}
                    )
                    yield scored.filter(gains + model.bias > 0)

    matches = texts.select("text").mapInArrow(
        find_toxic_joined_words, "word string, gain double"
    )
    max_gains = matches.groupBy("word").agg(F.round(F.max("gain"), 3).alias("gain"))
    return [
        [row.word]
        for row in max_gains.orderBy(desc("gain"), "word").limit(limit).collect()
    ]


def _fit_kernel_svm(
    positives: list[list[str]],
    hard_negatives: list[list[str]],
    negatives: list[list[str]],
    toxic_words: list[str],
    num_landmarks: int,
) -> tuple[SubsequenceKernel, np.ndarray, float]:
    """Select landmarks and fit the SVM, returning the kernel, landmark weights and bias."""
    confusable = _rank_distinctive_words(hard_negatives, negatives)[
        : num_landmarks // 4
    ]
    unmatched_positives = [
        words for words in positives if set(toxic_words).isdisjoint(words)
    ]
    gapped = [
        word[:pos] + _GAP_MARKER + word[pos:]
        for word in toxic_words
        for pos in range(1, len(word))
    ]
    candidates = [
        *toxic_words,
        *confusable,
        *gapped[: num_landmarks // 4],
        *_rank_distinctive_words(unmatched_positives, negatives),
    ]
    landmarks = list(dict.fromkeys(candidates))[:num_landmarks]
    kernel = SubsequenceKernel(landmarks)
    if not positives or not landmarks:
        return kernel, np.zeros(len(landmarks)), -1.0
    positives = positives + _obfuscate_examples(positives, set(toxic_words))
    examples = positives + hard_negatives + negatives
    feature_map = nystroem_map(kernel.matrix(landmarks)).astype(np.float32)
    features = np.empty((len(examples), feature_map.shape[1]), np.float32)
    for start in range(0, len(examples), 3000):
        batch = pa.array(examples[start : start + 3000])
        words = batch.values.dictionary_encode()
        similarity = kernel.matrix(to_python_strings(words.dictionary))[words.indices]
        features[start : start + 3000] = (
            segment_sums(similarity, batch.offsets.to_numpy()) @ feature_map
        )
    labels = np.where(np.arange(len(examples)) < len(positives), 1, -1).astype(
        np.float32
    )
    weights, bias = fit_svm(features, labels, _SVM_COST)
    return kernel, (feature_map @ weights).astype(float), bias


def _rank_distinctive_words(
    examples: Iterable[list[str]], background: Iterable[list[str]]
) -> list[str]:
    """Rank the examples' words by frequency relative to the background set, highest first."""
    example_counts, background_counts = (
        Counter(word for words in corpus for word in words if len(word) > 2)
        for corpus in (examples, background)
    )
    return sorted(
        example_counts,
        key=lambda word: (-example_counts[word] / (background_counts[word] + 1), word),
    )


def _obfuscate_examples(
    examples: Iterable[list[str]], toxic_words: set[str]
) -> list[list[str]]:
    """Insert a random letter into each toxic word, cycling through the insertion positions."""
    rng = random.Random(0)
    positions = {word: cycle(range(1, len(word))) for word in toxic_words}

    def obfuscate(word: str) -> str:
        pos = next(positions[word])
        return word[:pos] + rng.choice(string.ascii_lowercase) + word[pos:]

    return [
        [obfuscate(word) if word in toxic_words else word for word in words]
        for words in examples
    ]


def _fit_calibration(examples: Sequence[tuple]) -> tuple[float, ...]:
    """Fit a logistic regression on the features, weakly regularized toward the SVM's decision."""
    features = np.array([row[0] for row in examples]).reshape(-1, 3)
    labels = np.array([row[1] for row in examples], float)
    coefficients = prior = np.array([5.0, 0.0, -2.0])
    for _ in range(100):
        scores = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (scores - labels) + (coefficients - prior)
        hessian = features.T * (scores * (1 - scores)) @ features + np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, 2 * np.abs(step).max())
    return tuple(coefficients.tolist())
