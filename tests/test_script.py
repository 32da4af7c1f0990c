"""Tests for running SQL scripts. The SQL injection payloads are synthetic test data."""

import pytest

from payrel.plans.report import SECTIONS, run_analyses
from payrel.plans.script import (
    Script,
    ScriptError,
    analyses_script,
    read_script,
    run_script,
)
from payrel.queries.diagnostics import SCRIPT_RUNS
from payrel.sources.parquet import read_star
from payrel.sources.store import open_store
from tests.support import make_star, payment, rows


def run(spark, sql, target, **parameters):
    star = make_star(spark, [payment(1), payment(2, "FAILED")])
    return run_script(star, Script("own.sql", sql), str(target), parameters)


def test_splits_statements_only_on_semicolons_outside_comments_and_quotes():
    statements = [
        r"""SELECT 'a;''b\';', ";", r'\', 1 AS `c;``d`""",
        "SELECT /* one; /* nested; */ it's; */ 2 -- two; it's\n+ 3",
        "SELECT '--', '/*'",
    ]
    template = (
        "-- name: first\n{};;\n/* x */ {}; -- end\n\n-- name: last\n-- about it\n{}\n"
    )
    parsed = Script("own.sql", template.format(*statements)).statements()
    assert [stmt.text for stmt in parsed] == statements
    assert {stmt.name: stmt.line for stmt in parsed} == {
        "first": 2,
        "statement_2": 3,
        "last": 8,
    }
    assert Script("own.sql", "; -- nothing").statements() == []


@pytest.mark.parametrize("second", ["SELECT 'a", "/* /* */", "-- name: x\r SELECT 2"])
def test_malformed_script_fails_at_parse_time(second):
    with pytest.raises(ScriptError, match=r"^own\.sql:3: "):
        Script("own.sql", f"-- name: x\nSELECT 1;\n{second}").statements()


def test_statements_run_in_order_and_parameters_bind_as_literals(spark, tmp_path):
    injection_payload = "x'; DROP VIEW txns; -- \\' :other ${java.home}\n"
    published = run(
        spark,
        """CREATE OR REPLACE TEMP VIEW picked AS SELECT * FROM txns WHERE status = 'FAILED';
        -- name: before
        SELECT txn_id, :value AS value, ':value' AS `table`, NULL, 1 AS TXN_ID, 2 * 1.5 FROM picked;
        CREATE OR REPLACE TEMP VIEW picked AS SELECT * FROM transactions;
        SELECT count(*) FROM picked WHERE status <> :value""",
        tmp_path,
        value=injection_payload,
    )
    assert list(published.tables) == ["before", "statement_4"]
    assert rows(published.read("before")) == [
        (2, injection_payload, ":value", None, 1, 3)
    ]
    assert rows(published.read("statement_4")) == [(2,)]


@pytest.mark.parametrize(
    ("statement", "complaint"),
    [
        ("SELECT 1,\n:absent", r":4: .*absent"),
        ("SELECT 1,\n\nnowhere FROM txns", r":5: .*nowhere"),
        ("SELECT 1\n+ )", r":4: .*Syntax"),
        ("SELECT raise_error('on purpose') FROM txns", r":3: .*on purpose"),
    ],
    ids=["parameter", "column", "syntax", "run"],
)
def test_failure_reports_line_number_and_preserves_previous_results(
    spark, tmp_path, statement, complaint
):
    run(spark, "SELECT 'earlier'", tmp_path)
    with pytest.raises(ScriptError, match=rf"^own\.sql{complaint}"):
        run(spark, f"SELECT 'later';\n\n{statement}", tmp_path, other=1)
    assert rows(open_store(spark, str(tmp_path)).read("statement_1")) == [("earlier",)]


def test_read_script_accepts_path_or_uri(spark, tmp_path):
    file = tmp_path / "own.sql"
    file.write_text("SELECT 'é'", "utf-8-sig")
    assert {read_script(spark, path).text for path in (str(file), file.as_uri())} == {
        "SELECT 'é'"
    }


def test_packaged_script_publishes_all_analyses(spark, odd_folder, tmp_path):
    star = read_star(spark, odd_folder)
    published = run_script(
        star, analyses_script(), str(tmp_path), SCRIPT_RUNS["default"]
    )
    assert list(published.tables) == list(SECTIONS)
    for name, expected in run_analyses(star).items():
        assert published.read(name).dtypes == expected.dtypes
        assert rows(published.read(name)) == rows(expected)
