"""Tests comparing curriculum targets, sampling and positions with reference calculations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from payrel.llm.curriculum import (
    plan_curriculum,
    assign_round_robin_schedules,
    build_training_order,
)
from payrel.workspace import literal_rows
from tests.llm.corpus import (
    assert_runs_no_python,
    make_documents,
    lower_words,
    edge_case_rows,
)
from tests.support import rows


def make_schedules(spark, schedules):
    return literal_rows(
        spark, schedules.items(), "source string, schedule array<double>"
    )


def reference_capped_targets(sizes, weights):
    """Compute per-source targets, redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3 * sizes[s] for s in uncapped if scale * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def test_redistributes_targets_and_samples_whole_documents_on_edge_cases(spark):
    records = edge_case_rows() + [
        (100 + i, "w " * (1 + i % 9), "hot") for i in range(1500)
    ]
    docs_df = make_documents(spark, records)
    plan_df = plan_curriculum(docs_df, assign_round_robin_schedules(docs_df))
    assert_runs_no_python(plan_df)
    result = plan_df.collect()

    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for row in result:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (doc_id, len(lower_words(text))) for doc_id, text, _ in records
    )
    targets = reference_capped_targets(
        sizes, {"a": 1, "b": 2, "hot": 3, "é": 1, None: 2}
    )
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_words[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )


def test_training_order_follows_source_schedules(spark):
    knots = {
        "fading": [4.0, 0.0, 0.0],
        "steady": [1.0],
        "rising": [0.0, 2.0],
        "off": [None, -1.0],
    }
    sources = [*knots, "unlisted"]
    docs_df = make_documents(spark, [(i, "a b c", sources[i % 5]) for i in range(2000)])
    order_df = build_training_order(docs_df, make_schedules(spark, knots))
    assert order_df.select("row.*").columns == docs_df.columns
    order = rows(order_df.select("position", "row.source", "row.doc_id"))
    assert [row[0] for row in order] == sorted(row[0] for row in order)

    positions = defaultdict(list)
    for position, source, _ in order:
        positions[source].append(position)
    cdfs = {
        "fading": lambda t: 4 * t * (1 - t),
        "steady": lambda t: t,
        "rising": np.square,
    }
    assert positions.keys() == cdfs.keys()
    for source, cdf in cdfs.items():
        midpoints = (np.arange(667) + 0.5) / (2000 / 3)
        assert cdf(np.array(positions[source])) == pytest.approx(midpoints)

    repartitioned_df = build_training_order(
        docs_df.repartition(5), make_schedules(spark, knots)
    )
    assert (
        rows(repartitioned_df.select("position", "row.source", "row.doc_id")) == order
    )


def test_meets_target_despite_long_document_at_cutoff(spark):
    docs_df = make_documents(
        spark, [(i, "w " * (5000 if i < 10 else 10), "a") for i in range(110)]
    )
    plan_df = plan_curriculum(
        docs_df, make_schedules(spark, {"a": [1.0]}), budget_share=1 + 700 / 51_000
    )
    assert sum(row.taken for row in plan_df.collect()) == 51_700


@pytest.mark.parametrize(
    "table", [[], [(1, None, None), (2, " ", "a")]], ids=["empty", "blank"]
)
def test_samples_nothing_from_empty_or_blank_input(spark, table):
    docs_df = make_documents(spark, table)
    plan_df = plan_curriculum(docs_df, assign_round_robin_schedules(docs_df))
    assert rows(plan_df.select("size", "target", "taken")) == [(0, 0.0, 0)] * len(table)
