"""Test SimHash near-duplicate groups against a brute-force comparison of all pairs."""

import re
from collections import Counter
from itertools import combinations
from random import Random
from unittest import mock

import pytest
import xxhash
from pyspark.sql.functions import expr

from payrel.llm.components import connected_components
from payrel.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_links,
    near_duplicate_groups,
)
from payrel.llm.texts import document_key
from payrel.operators.joins import shortlist
from payrel.workspace import literal_rows, stage_to_parquet
from tests.llm.corpus import make_documents, lower_words, edge_case_rows, generate_prose
from tests.support import max_rows_broadcast, rows, rows_read, settings


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = lower_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, ones in enumerate(bit_counts) if 2 * ones > len(hashes))
    )


def components(nodes, edges) -> dict:
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in groups[src]:
            merged = groups[src] | groups[dst]
            groups |= dict.fromkeys(merged, merged)
    return groups


def near_groups(values, max_distance: int) -> dict:
    edges = (
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    )
    return components(values, edges)


@pytest.fixture(scope="module")
def table():
    near_duplicates = [
        (100 + i, f"{generate_prose(600, i % 3)} {generate_prose(i, i)}", "a")
        for i in range(45)
    ]
    return (
        edge_case_rows()
        + near_duplicates
        + [(200 + i, "The same text again", "b") for i in range(300)]
    )


@pytest.fixture(scope="module")
def expected(table):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, _ in table]
    groups = near_groups({value for _, value in fingerprints}, 2)
    assert any(len(group) > 2 for group in groups.values())

    def min_id_in_group(value: int) -> int | None:
        return min(
            (i for i, v in fingerprints if v in groups[value] and i is not None),
            default=None,
        )

    return [
        (doc_id, value, min_id_in_group(value), groups[value])
        for doc_id, value in fingerprints
    ]


def test_fingerprints_and_components_match_brute_force(spark, table, expected):
    actual = rows(near_duplicate_groups(make_documents(spark, table)))
    assert Counter(actual) == Counter(row[:3] for row in expected)


def test_only_exact_or_near_duplicates_are_looked_up(spark):
    records = [(i, generate_prose(20, i % 300), "a") for i in range(310)]
    groups_df = near_duplicate_groups(make_documents(spark, records))
    actual = []
    assert rows_read(spark, lambda: actual.extend(rows(groups_df))) == 310 + 10
    assert {row[0]: row[2] for row in actual} == {i: i % 300 for i in range(310)}


def test_deduplication_keeps_one_full_row_per_group(spark, table, expected):
    docs_df = make_documents(spark, table)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    min_id_by_group = {group: min_id for _, _, min_id, group in expected}
    assert Counter(row[0] for row in rows(deduplicated_df)) == Counter(
        min_id_by_group.values()
    )


@pytest.mark.parametrize(
    ("distance", "crowd"), [(1, 64), (2, 10**6), (2, 3), (3, 3), (4, 64)]
)
def test_links_preserve_components_in_and_near_hot_buckets(spark, distance, crowd):
    rng = Random(distance)
    values = [rng.getrandbits(64) for _ in range(6)]
    for _ in range(250):
        flipped_bits = rng.sample(
            rng.choice([range(64), range(32, 64)]), rng.randint(1, distance + 2)
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = set(map(signed, values))
    staged_df = stage_to_parquet(
        literal_rows(spark, zip(values), "fingerprint long").coalesce(2)
    )
    links = rows(find_fingerprint_links(staged_df, distance, crowd))
    assert all(0 < hamming_distance(*link) <= distance for link in links)
    assert components(values, links) == near_groups(values, distance)


def test_hot_bucket_is_salted_when_broadcast_is_disabled(spark, monkeypatch):
    monkeypatch.setattr("payrel.operators.joins.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("payrel.operators.joins.MIN_SHARE_ROWS", 1)
    rng = Random(7)
    hot_bucket = [rng.getrandbits(31) << 32 | 0xF0F0 for _ in range(600)]
    neighbours = [
        value ^ 1 << i ^ 1 << 32 + i for i, value in enumerate(hot_bucket[:30])
    ]
    values = {*hot_bucket, *neighbours}
    staged_df = stage_to_parquet(
        literal_rows(spark, zip(values), "fingerprint long").repartition(4)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        links_df = find_fingerprint_links(staged_df)
        links = rows(links_df)
        plan = links_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(segment#\d+, value#\d+L, _salt", plan)
    assert components(values, links) == near_groups(values, 2)


def test_rows_exploded_per_bit_are_not_broadcast_despite_small_files(spark):
    hot_bucket = [i << 32 | 0xF0F0 for i in range(200)]
    staged_df = stage_to_parquet(
        literal_rows(spark, zip(hot_bucket), "fingerprint long").coalesce(1)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        with mock.patch(
            "payrel.llm.simhash.shortlist", wraps=shortlist
        ) as shortlist_spy:
            links_df = find_fingerprint_links(staged_df)
        dfs = [links_df, *(call.args[0] for call in shortlist_spy.call_args_list)]
        plans = "".join(
            df._jdf.queryExecution().executedPlan().toString() for df in dfs
        )
    joins = set(re.findall(r"(\w+Join) \[(low|point)#", plans))
    assert joins == {("SortMergeJoin", "low"), ("SortMergeJoin", "point")}
    assert components(hot_bucket, rows(links_df)) == near_groups(hot_bucket, 2)


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_many_near_duplicates_are_not_broadcast_despite_small_files(spark, operator):
    # Use synthetic fingerprints: those of ids 2n and 2n + 1 differ by one bit.
    docs_df = spark.range(220_000).toDF("doc_id").selectExpr("doc_id", "'' AS text")
    actual = []
    fingerprints_df = docs_df.select(
        document_key().alias("document"),
        expr("xxhash64(doc_id DIV 2) ^ (doc_id % 2) AS fingerprint"),
    )
    with mock.patch("payrel.llm.simhash.simhashes", return_value=fingerprints_df):
        largest_broadcast = max_rows_broadcast(
            spark, lambda: actual.extend(rows(stage_to_parquet(operator(docs_df))))
        )
    assert largest_broadcast < 1_000
    if operator is near_duplicate_groups:
        assert sorted(row[::2] for row in actual) == [
            (i, i - i % 2) for i in range(220_000)
        ]
    else:
        assert sorted(actual) == [(i, "") for i in range(0, 220_000, 2)]


def test_long_chain_and_star_graphs_each_form_one_component(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1001 + i) for i in range(500)]
    labels = dict(
        rows(
            connected_components(
                stage_to_parquet(literal_rows(spark, edges, "a long, b long"))
            )
        )
    )
    assert sorted(Counter(labels.values()).values()) == [61, 501]
    assert all(labels[src] == labels[dst] for src, dst in edges)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
