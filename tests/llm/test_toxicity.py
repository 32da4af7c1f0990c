"""Test the subsequence kernel against a reference, and the classifier on held-out texts."""

import math
import os
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from payrel.llm import queries, toxicity
from payrel.llm.sentences import chunk_words
from payrel.llm.string_kernel import (
    KERNEL_DEGREE,
    GAP_DECAY,
    MOST_SKIPPED,
    SubsequenceKernel,
    fit_svm,
    nystroem_map,
)
from payrel.llm.texts import is_held_out
from payrel.workspace import literal_rows
from tests.llm.corpus import make_documents, edge_case_rows, generate_prose
from tests.support import rows

# Mild insults used to generate synthetic labelled sentences.
INSULTS = ["nincompoop", "blockhead", "dimwit", "numbskull"]


def reference_kernel(word_a: str, word_b: str) -> float:
    def extract_features(word: str) -> Counter:
        weights = Counter()
        padded = f" {word} " if len(word) > 2 else ""
        for indices in combinations(range(len(padded)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= MOST_SKIPPED:
                weights["".join(padded[i] for i in indices)] += GAP_DECAY**skipped
        return weights

    def dot_product(left: str, right: str) -> float:
        right_features = extract_features(right)
        return sum(
            weight * right_features[ngram]
            for ngram, weight in extract_features(left).items()
        )

    norm = (dot_product(word_a, word_a) * dot_product(word_b, word_b)) ** 0.5
    return (dot_product(word_a, word_b) / norm) ** KERNEL_DEGREE if norm else 0.0


def make_examples(spark, examples):
    return literal_rows(spark, examples, "text string, toxic int").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    clean = [(generate_prose(9, seed), 0) for seed in range(600)]
    seeds = range(600, 720)
    toxic = [
        (
            f"{generate_prose(4, seed)} {rng.choice(INSULTS)} {generate_prose(4, seed + 1)}",
            1,
        )
        for seed in seeds
    ]
    return toxicity.train(
        make_examples(spark, [*clean, *toxic, (None, 0), ("dimwit", None), toxic[0]])
    )


def test_kernel_matches_reference():
    words = [
        "dimwit",
        "dxiimwit",
        "ab",
        "",
        "aaaaaa",
        "bléckhead",
        "日本語日本",
        "nincompoopnincompoop",
    ]
    landmarks = [*INSULTS, "aaa", "日本日"]
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    kernel = SubsequenceKernel(landmarks)
    assert kernel.matrix(words) == pytest.approx(np.array(expected), abs=1e-5)
    features = kernel.matrix(landmarks) @ nystroem_map(kernel.matrix(landmarks))
    assert features @ features.T == pytest.approx(kernel.matrix(landmarks), abs=1e-5)
    assert kernel.matrix(["xyz" * 500 + "dimwit"])[0, 2] > 0


def test_svm_matches_gradient_descent_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 3))
    labels = np.sign(features @ [1, -2, 0] + 0.5 + rng.normal(size=200))
    design_matrix = np.column_stack([features, np.ones(200)])
    gd_weights = np.zeros(4)
    for _ in range(5000):
        slack = np.maximum(1 - labels * (design_matrix @ gd_weights), 0)
        gd_weights -= 0.0005 * (gd_weights - 2.0 * (slack * labels) @ design_matrix)
    assert np.append(*fit_svm(features, labels, 2.0)) == pytest.approx(
        gd_weights, abs=0.02
    )


def test_score_matches_reference_kernel(spark, model):
    sentences = [["kaze", "dimwit", "vuqi"], ["bafe", "gyjo"], ["numbxskull", "kaze"]]
    landmark_weights = list(zip(model.kernel.landmarks, model.weights, strict=True))
    margins = [
        sum(
            w * reference_kernel(word, landmark)
            for word in words
            for landmark, w in landmark_weights
        )
        for words in sentences
    ]
    total_margin = sum(
        min(max(margin + model.bias, 0), toxicity.FULL_MARGIN) for margin in margins
    )
    log_odds = np.dot([math.log1p(total_margin), math.log1p(7), 1], model.curve)
    examples_df = make_examples(spark, [(". ".join(map(" ".join, sentences)), 1)])
    ((score,),) = rows(examples_df.select(model.score(col("text"))))
    assert total_margin > 0 and math.log(score / (1 - score)) == pytest.approx(
        log_odds, abs=1e-3
    )


def test_long_words_are_chunked_into_bounded_sentences_without_truncation():
    words, sentence_starts, text_starts = chunk_words(
        toxicity.split_sentences(pa.array(["ab" * 700 + "dimwit"]))
    )
    assert words[-1].as_py().endswith("dimwit") and len(words) == 100
    assert (sentence_starts.tolist(), text_starts.tolist()) == (
        [0, 48, 96, 100],
        [0, 3],
    )


def test_sentences_split_on_punctuation_newlines_and_text_boundaries():
    fourteen_words = " ".join(map(str, range(10, 24)))
    texts = ["One, two two. Th-ree\nf o u r a", "b c", "", " ... ", fourteen_words]
    words, sentence_starts, text_starts = toxicity.split_sentences(pa.array(texts))
    sentences = [
        words[start:end].to_pylist() for start, end in pairwise(sentence_starts)
    ]
    assert sentences[:4] == [["one", "two"], ["three"], ["foura"], ["b", "c"]]
    assert list(map(len, sentences[4:])) == [12, 2] and text_starts.tolist() == [
        0,
        3,
        4,
        4,
        4,
        6,
    ]


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    obfuscated = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "blockxhead",
        "numbbskulll",
        "nincompop",
    ]
    examples = [(f"ka zevu {word} qiba fe", 1) for word in obfuscated]
    examples += [(generate_prose(12, 5000 + i), 0) for i in range(200)]
    prediction = (model.score(col("text")) >= 0.5).cast("int")
    misclassified_df = make_examples(spark, examples).where(prediction != col("toxic"))
    assert rows(misclassified_df) == []


def test_detects_insults_split_by_spaces(spark, model):
    # Synthetic obfuscations. The last two cover a repeated fragment and an insult that spans
    # the point where a long sentence is split.
    split_insults = [
        "di mw it",
        "bl oc kh ea d",
        "num bsk ull",
        "block head",
        "ni nc om po p",
    ]
    split_insults += ["it di mw it", "10 11 12 13 14 15 16 17 di mw it"]
    examples_df = make_examples(
        spark, [(f"ka zevu {insult} qiba fe", 1) for insult in split_insults]
    )
    assert rows(examples_df.where(model.score(col("text")) < 0.5)) == []


def test_sample_model_detects_short_insults_split_by_spaces(spark, sample_folder):
    # Synthetic toxic sentences.
    examples_df = make_examples(spark, [("you sc um", 1), ("you id io t", 1)])
    score = queries.toxicity_model(spark, sample_folder).score(col("text"))
    assert rows(examples_df.where(score < 0.5)) == []


def test_sample_model_is_robust_to_letter_insertion(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    is_flagged = queries.toxicity_model(spark, folder).score(col("text")) >= 0.5
    # Synthetic toxic sentences.
    insults = "clown disgusting idiot loser moron pathetic scum stupid trash worthless".split()
    splits = [(word[:i], word[i:]) for word in insults for i in range(1, len(word))]
    examples = [
        (f"you {prefix}{letter}{suffix}", 1)
        for prefix, suffix in splits
        for letter in "xqe"
    ]
    assert make_examples(spark, examples).where(is_flagged).count() >= 0.9 * len(
        examples
    )

    labels_df = queries.read(spark, folder, "labels").where(
        is_held_out(queries.TOXICITY_FOLDS)
    )
    held_out_df = queries.read(spark, folder).join(labels_df, "doc_id")
    flag_rates = dict(
        rows(held_out_df.groupBy("toxic").agg(avg(is_flagged.cast("int"))))
    )
    assert flag_rates[1] >= 0.88 and flag_rates[0] <= 0.01


def test_word_fragments_are_rejoined_only_within_a_text(model):
    intact, spaced, *fragments = model.evidence(
        pa.array(["dimwit", "di mw it", "di", "mw", "it"])
    )[:, 0]
    assert intact > 0 and spaced == pytest.approx(intact) and fragments == [0, 0, 0]


def test_drop_toxic_preserves_edge_cases_and_drops_long_text_with_toxic_suffix(
    spark, model
):
    toxic_row = (99, f"{generate_prose(20_000)}. " + "Ka ze blockhead. " * 50, "a")
    docs_df = make_documents(spark, [*edge_case_rows(), toxic_row])
    clean_df = toxicity.drop_toxic(docs_df, model)
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:3] for row in rows(clean_df)) == Counter(edge_case_rows())
    assert rows(toxicity.drop_toxic(make_documents(spark, []), model)) == []


def test_sampling_caps_each_class_and_skips_null_labels(spark):
    docs_df = make_documents(spark, [(i, f"text {i}", "a") for i in range(30)])
    labels = [(i, 0) for i in range(20)] + [(0, 1), (25, None), (None, 1)]
    labels = literal_rows(spark, labels, "doc_id long, toxic int")
    sample_df = toxicity.sample_labelled_docs(docs_df, labels, 5)
    assert Counter(toxic for _, toxic in rows(sample_df)) == {False: 5, True: 1}


def test_held_out_predictions_meet_recall_and_specificity_thresholds(
    spark, sample_folder
):
    scores_df = queries.toxicity_scores(spark, sample_folder).where("held_out")
    labelled_df = scores_df.join(queries.read(spark, sample_folder, "labels"), "doc_id")
    confusion_matrix = Counter(rows(labelled_df.select("toxic", "predicted")))
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 0
    )
    assert confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
