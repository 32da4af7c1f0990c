"""Tests that each query matches its reference SQL, where one is defined."""

import pytest

from payrel.queries.catalog import QUERIES, get_reference_sql
from payrel.queries.causes import RECOMMENDATION_FIGURES_SQL
from payrel.queries.panels import POCKET_CALLOUT_FIGURES_SQL
from tests.support import assert_same_rows, rows, run_sql, settings

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if get_reference_sql(name)]


def assert_matches_definition(spark, name, folder):
    actual = QUERIES[name](spark, folder).toArrow()
    expected = run_sql(folder, get_reference_sql(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows(actual), rows(expected))
    return actual.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_matches_reference_sql_on_sample_tables(spark, sample_folder, name):
    assert assert_matches_definition(spark, name, sample_folder) > 0


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("pocket_callout", POCKET_CALLOUT_FIGURES_SQL),
        ("recommendation_report", RECOMMENDATION_FIGURES_SQL),
    ],
    ids=["pocket_callout", "recommendation_report"],
)
def test_matches_reference_sql_excluding_narrative_column(spark, any_folder, name, sql):
    actual = QUERIES[name](spark, any_folder).toArrow()
    expected = run_sql(any_folder, sql)
    assert actual.schema.names[:-1] == expected.schema.names
    assert actual.schema.types[:-1] == expected.schema.types and actual.num_rows > 0
    assert_same_rows([row[:-1] for row in rows(actual)], rows(expected))


@pytest.mark.parametrize("name", ["load_with_quarantine", "merge_feed"])
def test_matches_reference_sql_with_broadcast_disabled(
    spark, odd_folder, name, monkeypatch
):
    monkeypatch.setattr("payrel.operators.joins.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("payrel.operators.joins.MIN_SHARE_ROWS", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_definition(spark, name, odd_folder)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_folder, name):
    if name in QUERIES_WITH_DEFINITIONS:
        assert_matches_definition(spark, name, empty_folder)
    else:
        expected = [("base", "all", 0, 0, 0.0)] if name == "fit_risk_factors" else []
        assert rows(QUERIES[name](spark, empty_folder)) == expected
