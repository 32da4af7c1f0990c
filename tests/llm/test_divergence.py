"""Tests comparing the source divergence audit with Python and SQL reference implementations."""

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from payrel.llm import divergence, queries
from payrel.llm.term_counts import extract_terms
from payrel.workspace import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, rows, run_sql

CLASHING_COLUMNS = "term count documents block term_id word bits p q mass absent tiles rank item".split()


def make_corpus(spark, records):
    return with_extra_columns(
        literal_rows(spark, records, "lang string, source string, text string"),
        CLASHING_COLUMNS,
    )


def reference_terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_audit(records, top_terms):
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in records:
        counts[lang or "", source or ""].update(reference_terms(text))
        doc_freqs[lang or ""].update(set(reference_terms(text)))

    def estimate_probs(lang, term_counts):
        vocabulary = [term for term, count in doc_freqs[lang].items() if count >= 3]
        smoothed_total = sum(term_counts[term] + 1 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // smoothed_total
            for term in vocabulary
        }

    for (lang, source), term_counts in counts.items():
        sources = {
            other: counts[lang, other]
            for other_lang, other in counts
            if other_lang == lang
        }
        p, baseline = estimate_probs(lang, term_counts), estimate_probs(
            lang, sum(sources.values(), Counter())
        )
        pair_scores = {
            other: sum(
                (p[term] - q) ** 2 // q
                for term, q in estimate_probs(lang, other_counts).items()
            )
            for other, other_counts in sources.items()
            if other != source
        }
        term_scores = {
            t: (p[t] - q) ** 2 // q
            for t, q in baseline.items()
            if term_counts[t] and p[t] > q
        }
        for part, scores, limit in (
            ("pair", pair_scores, None),
            ("term", term_scores, top_terms),
        ):
            ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))[
                :limit
            ]
            for rank, item in enumerate(ranked, start=1):
                yield lang, source, part, item, scores[item], rank


def edge_case_corpus():
    hot_key_rows = [("en", "hot", generate_prose(80, seed)) for seed in range(60)]
    regular_rows = [
        (("en", "de")[i % 2], f"s{i % 7}", generate_prose(i, 100 + i))
        for i in range(70)
    ]
    edge_cases = [
        (None, source, text)
        for source in (None, "", "é", "z")
        for text in EDGE_CASE_TEXTS
    ]
    without_terms = [
        ("en", "digits", "123 456"),
        ("xx", "a", "once"),
        ("xx", "b", None),
    ]
    return [
        *hot_key_rows,
        *regular_rows,
        *edge_cases,
        *without_terms,
        ("alone", "a", "x"),
        ("en", "s1", generate_prose(30_000)),
    ]


def test_terms_do_not_span_document_boundaries():
    texts = ["Ab", "cD@[`{z", "", "É9ß_x", *filter(None, EDGE_CASE_TEXTS), "...", "end"]
    terms, lengths = extract_terms(pa.array(["skipped", *texts])[1:])
    assert terms.to_pylist() == [
        term for text in texts for term in reference_terms(text)
    ]
    assert lengths.tolist() == [len(reference_terms(text)) for text in texts]


@pytest.mark.parametrize("spread", [False, True], ids=["one tile", "tiles and salts"])
def test_audit_matches_brute_force_reference(spark, monkeypatch, spread):
    if spread:
        monkeypatch.setattr(divergence, "SOURCES_PER_TILE", 2)
        monkeypatch.setattr("payrel.operators.joins.MAX_BROADCAST_BYTES", 0)
    records = edge_case_corpus()
    audit_df = divergence.audit_sources(make_corpus(spark, records), top_terms=25)
    assert_same_rows(rows(audit_df), list(reference_audit(records, 25)))


def test_builds_one_term_bitmap_per_group_and_count(spark):
    counts = [
        ("en", "a", term_id, count)
        for term_id, count in ((0, 1), (63, 1), (64, 1), (1, 5))
    ]
    counts_df = literal_rows(
        spark, counts, "lang string, source string, term_id long, count long"
    )
    bitmaps_df = divergence.build_count_bitmaps(counts_df).select(
        "count", "word", "bits"
    )
    assert sorted(rows(bitmaps_df)) == [(1, 0, 1 - 2**63), (1, 1, 1), (5, 0, 2)]


def test_counts_above_nine_billion_do_not_overflow(spark, monkeypatch):
    counts = [("en", "a", "x", 10**13, 3), ("en", "b", "y", 10**13, 3)]
    ddl = "lang string, source string, term string, count long, documents long"
    monkeypatch.setattr(
        divergence, "count_terms", lambda _: literal_rows(spark, counts, ddl)
    )
    audit_df = divergence.audit_sources(
        make_corpus(spark, [("en", "a", ""), ("en", "b", "")])
    )
    expected = (10**9 - 1) ** 2 + (10**9 - 1) ** 2 // 10**9
    assert rows(audit_df.where("part = 'pair'").select("value")) == [(expected,)] * 2


def test_empty_input_returns_no_rows(spark):
    assert rows(divergence.audit_sources(make_corpus(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_folder):
    actual = queries.source_divergence(spark, sample_folder).toArrow()
    expected = run_sql(sample_folder, queries.SOURCE_DIVERGENCE_SQL, ["documents"])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows(actual), rows(expected))
