"""Test 1-bit quantisation and nearest-neighbour search against brute force on synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from payrel.llm import queries
from payrel.llm.bit_codes import InnerProductTable, quantise
from payrel.llm.neighbours import build_index, search
from payrel.workspace import literal_rows
from tests.support import rows


def make_vectors(spark, records):
    df = literal_rows(spark, records, "vec_id long, embedding array<float>").coalesce(2)
    conflicting_columns = ["score", "rank", "code", "block", "lot", "query", "floor"]
    return df.withColumns(dict.fromkeys(conflicting_columns, lit("extra")))


def test_estimates_are_unbiased_and_match_predicted_standard_error():
    rng = np.random.default_rng(0)
    rotated = rng.normal(size=(4000, 256))
    query = np.eye(256)[0] * 0.6 + 0.05
    query = np.linalg.qr(rng.normal(size=(256, 256)))[0] @ query / np.linalg.norm(query)
    codes, scale, std_error = quantise(rotated)
    errors = (
        scale * ((2.0 * np.unpackbits(codes, axis=1) - 1) @ query) - rotated @ query
    ) / std_error
    assert abs(errors.mean()) < 0.05 and errors.std() == pytest.approx(1, abs=0.05)


def test_packed_inner_products_match_sign_vector_products():
    rng = np.random.default_rng(2)
    rotated = np.vstack([rng.normal(size=(9, 256)), np.ones((1, 256))])
    rotated /= np.linalg.norm(rotated, axis=1, keepdims=True)
    codes = np.vstack(
        [rng.integers(256, size=(3000, 32)), np.full((1, 32), 255)]
    ).astype(np.uint8)
    products = InnerProductTable(rotated)
    exact = (2.0 * np.unpackbits(codes, axis=1) - 1) @ rotated.T
    assert np.abs(products.of(codes) * products.step - exact).max() <= products.rounding


def test_nearest_embeddings_finds_neighbours_of_every_twentieth_vector(
    spark, sample_folder
):
    vectors_df = queries.read(spark, sample_folder, "embeddings").select(
        "vec_id", "embedding"
    )
    ids, matrix = map(np.array, zip(*sorted(rows(vectors_df)), strict=True))
    exact = matrix @ matrix.T
    np.fill_diagonal(exact, -np.inf)
    top_k = dict(zip(ids, ids[np.argsort(-exact, kind="stable")[:, :20]], strict=True))
    expected = {
        (query_id, vec_id)
        for query_id in ids[ids % 20 == 0]
        for vec_id in top_k[query_id]
    }
    actual = rows(
        queries.nearest_embeddings(spark, sample_folder).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.98 * len(expected)


def test_recall_is_high_and_scores_are_exact_across_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = (
        (rng.normal(size=(1500, 64)) + 0.3) * rng.uniform(0.5, 2, (1500, 1))
    ).astype("f4")
    vectors_df = make_vectors(spark, enumerate(matrix.tolist()))
    actual = rows(
        search(
            build_index(vectors_df),
            vectors_df.where("vec_id % 2 = 0"),
            20,
            block_rows=500,
        )
    )

    exact = matrix.astype(float) @ matrix.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    top_k = np.argsort(-exact)[:, :20]
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 1500, 2)
        for vec_id in top_k[query_id]
    }
    assert len(actual) == len(expected)
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) > 0.99 * len(expected)
    assert all(
        abs(score - exact[query_id, vec_id]) < 1e-11
        for query_id, _, vec_id, score in actual
    )
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3]))


def test_ties_among_duplicate_vectors_prefer_smaller_ids(spark):
    vectors_df = make_vectors(spark, [(i, [0.1, 0.7, -0.3]) for i in range(300)])
    result_df = search(
        build_index(vectors_df), vectors_df.where("vec_id = 1"), 3, block_rows=100
    )
    assert sorted(rows(result_df.select("rank", "vec_id"))) == [(1, 0), (2, 2), (3, 3)]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [-3.0]),
        (12, [0.5, 1.0, 4.0]),
    ]
    vectors_df = make_vectors(
        spark, [*enumerate(invalid_vectors), (None, [9.0, 9.0]), *valid_rows]
    )
    result_df = search(build_index(vectors_df), vectors_df.where("vec_id <= 10"), 20)
    assert sorted(rows(result_df)) == [(10, 1, 12, 2.5), (10, 2, 11, -3.0)]


def test_query_without_pruning_threshold_returns_all_other_vectors(spark):
    vectors_df = make_vectors(spark, [(i, [1.0, i - 4.0]) for i in range(9)])
    result_df = search(
        build_index(vectors_df), vectors_df.where("vec_id = 8"), 20, block_rows=1
    )
    assert sorted(rows(result_df.select("rank", "vec_id"))) == list(
        enumerate(range(7, -1, -1), 1)
    )


def test_empty_index_returns_no_rows(spark):
    assert (
        search(
            build_index(make_vectors(spark, [])), make_vectors(spark, [(1, [1.0])]), 5
        ).collect()
        == []
    )
