"""Test that only the first record of each CSV file is its header. The files are synthetic."""

import pytest

from payrel.plans import dashboard, quarantine
from payrel.plans.load import load_deliveries
from payrel.schema import BANKS, TXNS
from payrel.sources.csv_headers import expected_header
from tests.odd_tables import csv_line, valid_delivery, write_delivery
from tests.support import payment, rows, format_rows


def test_duplicate_header_is_counted_rejected_and_quarantined(spark, tmp_path):
    records = valid_delivery()
    for table in (TXNS, BANKS):
        records[table.name].insert(2, expected_header(table))
    source = write_delivery(tmp_path / "source", records)

    (attempt,) = load_deliveries(spark, [source], str(tmp_path / "warehouse"))
    assert attempt.records == {name: len(lines) for name, lines in records.items()}
    type_violations = {(table.name, table.key, "type", 1) for table in (TXNS, BANKS)}
    assert type_violations < set(attempt.violations)

    raw_records = quarantine.read_delivery_records(spark, source, delivery=1)
    quarantined_df = quarantine.load_with_quarantine(
        raw_records, str(tmp_path / "sifted")
    ).read("quarantine")
    assert sorted(rows(quarantined_df.select("table_name", "record_no"))) == [
        ("banks", 3),
        ("txns", 3),
    ]


def test_dashboard_resolves_columns_by_name_per_file(spark, tmp_path):
    source = write_delivery(
        tmp_path / "source", valid_delivery() | {"txns": [], "banks": []}
    )
    (tmp_path / "source" / "banks_2.csv").write_text(
        "bank_name,bank_id\nZorvani Bank,3\nOther,1\n"
    )
    (tmp_path / "source" / "txns_2.csv").write_text(
        'note,"status",txn_id,mode_id,bank_id,device_id,amount,txn_time,reason_id\n'
        '"seen, ok",FAILED,1,1,3,1,25.00,2025-01-01 01:00:00,\n'
        "a cell short,FAILED,2,1,3,1,25.00,2025-01-01 01:00:00\n"
    )
    (tmp_path / "source" / "txns_3.csv").write_text(
        f"{expected_header(TXNS)}\n{csv_line(payment(3))}\n"
    )
    panels = dashboard.refresh_dashboard(spark, source, str(tmp_path / "panels"))
    banks_df = (
        panels.read("bars")
        .where("dimension = 'bank'")
        .select("label", "total", "failed")
    )
    assert format_rows(banks_df) == ["Other | 1 | 0", "Zorvani Bank | 1 | 1"]
    assert format_rows(panels.read("pocket_callout").drop("callout")) == [
        "selected | 1 | 100 | 25.00 | 1 | 0 | 1 | 0"
    ]
