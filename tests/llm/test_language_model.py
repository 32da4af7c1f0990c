"""Test context-mixing model normalisation and training, and the unigram baseline formula."""

import math
from bisect import bisect
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, struct

from payrel.llm.context_mixing import Network, extract_ngrams, initial_parameters, train
from payrel.llm.match_model import MATCH_LENGTHS, PRIOR, compute_adapted_costs
from payrel.llm.unigram import with_unigram_score
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_words,
    edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def model(spark):
    records = edge_case_rows() + [
        (100 + i, f"{generate_prose(100, i)} so be it", "a") for i in range(100)
    ]
    return train(make_documents(spark, records), table_bits=20)


@pytest.fixture(scope="module")
def network(model):
    return model.network()


def bits_per_byte(network, text):
    (nats,), (size,) = network.text_costs(pa.array([text]))
    return nats / math.log(2) / size


def reference_probability(model, context: bytes, byte: int) -> float:
    """Compute a byte's probability under the trained model, one bit at a time."""
    mixer, refiner = np.split(
        model.parameters.astype(float), [len(model.orders) ** 2 * 8]
    )
    mixer = mixer.reshape(len(model.orders), -1)
    refiner = refiner.reshape(256, -1)
    slots, probability = model.slots.value, 1.0
    for bit_index in range(8):
        prefix = (256 + byte) >> 8 - bit_index
        nibble_context, slot_offset = (
            (1, prefix)
            if bit_index < 4
            else (16 + byte // 16, (16 + byte % 16) >> 8 - bit_index)
        )
        inputs, gate = [], 0
        for order_index, order in enumerate(model.orders):
            key = (
                (int.from_bytes(context[-order:]) * 8 + order) * 32 + nibble_context
            ) * 0x2545F4914F6CDD1D
            key = (key + 2**63) % 2**64 - 2**63
            bucket_start = ((key ^ key >> 29) * 0x61C8864680B583EB >> 32) & len(
                slots
            ) - 16
            levels = divmod(int(slots[bucket_start + slot_offset]), 256)
            ones, zeros = (
                level if level < 32 else 32 * 1.13 ** (level - 32) for level in levels
            )
            inputs.append(math.log((ones + 0.25) / (zeros + 0.25)))
            if ones + zeros:
                gate = 8 * order_index + bisect([1, 2, 3, 6, 16, 64, 512], ones + zeros)
        mixed_logit = min(max(mixer[:, gate] @ inputs, -12), 12)
        logit = mixed_logit + np.interp(mixed_logit + 12, range(26), refiner[prefix])
        probability /= 1 + math.exp(-logit if byte >> 7 - bit_index & 1 else logit)
    return probability


def reference_nats(model, text: str) -> float:
    """Compute a text's negative log-likelihood, updating the match model after each byte."""
    data = ("\n" * 6 + " ".join(lower_words(text)) + "\n").encode()
    predicted_bytes = {}
    match_counts = defaultdict(lambda: np.full((2, 2), PRIOR))
    match_length = 0
    nats = 0.0
    for i in range(6, len(data)):
        context, byte = data[i - 6 : i], data[i]
        probability = reference_probability(model, context, byte)
        hit = predicted_bytes.get(context) == byte
        if context in predicted_bytes:
            match_prob = reference_probability(model, context, predicted_bytes[context])
            observed, expected = match_counts[bisect(MATCH_LENGTHS, match_length)]
            probability *= (observed / expected)[int(hit)] / (
                observed / expected @ [1 - match_prob, match_prob]
            )
            observed[int(hit)] += 1
            expected += [1 - match_prob, match_prob]
        predicted_bytes[context], match_length = byte, (match_length + 1) * hit
        nats -= math.log(probability)
    return nats


def test_text_costs_match_bitwise_reference(model, network):
    texts = [
        generate_prose(60, 7),
        "",
        EDGE_CASE_TEXTS[5],
        "a" * 50,
        f"{generate_prose(9, 1)} new one " * 4,
        generate_prose(60, 7),
    ]
    nats, _ = network.text_costs(pa.array(texts))
    assert nats == pytest.approx(
        [reference_nats(model, text) for text in texts], rel=1e-4
    )
    assert nats[0] == nats[-1]


def test_repeating_unseen_phrase_lowers_bits_per_byte(network):
    cost_1x, cost_10x, cost_200x = (
        bits_per_byte(network, "odd crimson mist " * n) for n in (1, 10, 200)
    )
    assert cost_10x < cost_1x / 2 and cost_200x < 0.2


def test_adapted_probabilities_sum_to_one(network):
    ngrams, offsets = extract_ngrams(
        pa.array(["so be it kaze so be it kaze so be it"]), 6
    )

    def adapted_probability(last_byte: int) -> float:
        ngrams[-1] = ngrams[-1] & -256 | last_byte
        return math.exp(
            -compute_adapted_costs(ngrams, offsets, network.gram_costs(ngrams))[-1]
        )

    assert sum(map(adapted_probability, range(256))) == pytest.approx(1, abs=1e-4)


def test_unigram_score_requires_only_text_column(spark):
    texts_df = make_documents(spark, [(1, "a b", None)]).select("text")
    assert with_unigram_score(texts_df, lit(True)).first()[:3] == (3, 3, 3)


def test_ngrams_pack_each_byte_with_context_from_same_text():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    ngrams, offsets = extract_ngrams(pa.array(texts), 3)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        padded = f"\n\n\n{' '.join(lower_words(text))}\n".encode()
        expected = [int.from_bytes(padded[i : i + 4]) for i in range(len(padded) - 3)]
        assert ngrams[start:end].tolist() == expected


@pytest.mark.parametrize("context", [b"\n\n\n\n\n", b" kaze", b"\xff\x00new"])
def test_next_byte_probabilities_sum_to_one(network, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp(-network.gram_costs(ngrams)).sum() == pytest.approx(1, abs=1e-4)


def test_trained_weights_outperform_initial_weights_on_held_out_text(model, network):
    held_out = generate_prose(3000, seed=999)
    untrained = Network(
        model.orders, model.slots.value, initial_parameters(len(model.orders))
    )
    assert bits_per_byte(network, held_out) < min(
        bits_per_byte(untrained, held_out), 2.0
    )
    shuffled = "".join(Random(0).sample(held_out, len(held_out)))
    assert bits_per_byte(network, shuffled) > 6


def test_context_spans_word_boundaries(network):
    assert (
        bits_per_byte(network, "ka so be it")
        < bits_per_byte(network, "ka be so it") - 0.5
    )


def test_edge_case_scores_depend_only_on_text(spark, model, network):
    docs_df = make_documents(spark, edge_case_rows()).withColumn("copy", col("text"))
    scored_df = with_unigram_score(docs_df, lit(True), model=model)
    for text, score in scored_df.select(
        "copy", struct("score", "bits_per_byte")
    ).collect():
        (nats,), _ = network.text_costs(pa.array([text or ""]))
        assert score.score == pytest.approx(-nats / math.log(10)) and score.score < 0
        assert score.bits_per_byte == pytest.approx(bits_per_byte(network, text or ""))


def test_model_trained_on_empty_corpus_scores_eight_bits_per_byte(spark):
    empty_model = train(make_documents(spark, []), table_bits=18)
    ((score,),) = (
        make_documents(spark, [(1, "ab", None)])
        .select(empty_model.score(col("text")))
        .collect()
    )
    assert score.bits_per_byte == pytest.approx(8)


@pytest.mark.parametrize(
    ("table", "sources"),
    [(edge_case_rows(), ["a", "é"]), (edge_case_rows()[:5], ["none"]), ([], ["a"])],
    ids=["odd", "untrained", "empty"],
)
def test_unigram_baseline_matches_formula_for_common_and_rare_words(
    spark, table, sources
):
    def tokenize(text):
        return [*lower_words(text), None]

    training_texts = (text for _, text, source in table if source in sources)
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokenize(text)
            ),
        )
        for doc_id, text, _ in table
    ]
    scored_df = with_unigram_score(
        make_documents(spark, table), col("source").isin(sources), 20
    )
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    assert_same_rows(rows(scored_df.select(*columns)), expected)
