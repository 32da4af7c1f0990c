"""Test that CSV parsing is independent of input splits. The malformed input is synthetic."""

import gzip
import re
from random import Random

import pytest

from payrel.plans.dashboard import read_dashboard_source
from payrel.schema import MERCHANTS, TXNS, USERS
from payrel.sources import csv_records
from payrel.sources.csv_headers import expected_header
from tests.odd_tables import csv_line
from tests.support import assert_same_rows, payment, rows, settings

CELL = r'(?:"(?:[^"]|"")*+"|[^",\n]*+)'
VALID_RECORD_PATTERN = re.compile(rf"{CELL}(?:,{CELL})*+\r?(?=\n|\Z)")


def split_settings(spark, split_bytes, batch_size=10_000):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.maxPartitionNum": "8",
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size),
        },
    )


def reference_records(text, max_record_bytes=csv_records.MAX_RECORD_BYTES):
    """Scan the text sequentially, yielding each record's zero-based start line and text."""
    offset, line_no = 0, 0
    while offset < len(text):
        match = VALID_RECORD_PATTERN.match(text, offset)
        is_valid = match and len(match[0].encode()) < max_record_bytes
        record = (match if is_valid else re.compile(r"[^\n]*").match(text, offset))[0]
        yield line_no, record.removesuffix("\r")
        offset = offset + len(record) + 1
        line_no = line_no + record.count("\n") + 1


@pytest.mark.parametrize("split_bytes", [40, 10**6], ids=["in splits", "whole"])
def test_multiline_quoted_field_is_not_parsed_as_separate_record(
    spark, tmp_path, split_bytes
):
    notes = [
        "called bank\nno answer",
        f" x\r\n{csv_line(payment(99))},y\n",
        "",
        None,
        '\n"\n',
    ]
    txns_with_notes = [(*payment(i, "FAILED"), note) for i, note in enumerate(notes)]
    lines = [csv_line((*TXNS.columns, "the\nnote")), *map(csv_line, txns_with_notes)]
    (tmp_path / "txns.csv").write_text("\r\n".join(lines), newline="")
    (tmp_path / "txns_2.csv.gz").write_bytes(
        gzip.compress("\n".join(lines[:3]).encode())
    )
    (tmp_path / "txns_3.csv").write_text(
        f"{expected_header(TXNS)}\n{csv_line(payment(7))}"
    )
    expected = [*txns_with_notes, *txns_with_notes[:2], (*payment(7), None)]

    with split_settings(spark, split_bytes):
        with_notes_df = read_dashboard_source(
            spark, str(tmp_path), extra=["the\nnote"]
        ).txns
        without_notes_df = read_dashboard_source(spark, str(tmp_path)).txns
    assert_same_rows(rows(with_notes_df.drop("source_header")), expected)
    assert_same_rows(
        rows(without_notes_df.drop("source_header")), [row[:-1] for row in expected]
    )
