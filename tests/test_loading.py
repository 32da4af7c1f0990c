"""Test the CSV ingestion jobs. The invalid records are synthetic."""

import pytest

from payrel.operators.dashboard import Selection
from payrel.operators.integrity import count_violations
from payrel.plans import dashboard, quarantine, report
from payrel.plans.load import load_deliveries
from payrel.sources.store import open_store
from payrel.sources.warehouse import read_warehouse
from tests.odd_tables import EDGE_CASE_TEXTS, valid_delivery, write_delivery
from tests.support import make_star, payment, rows, format_rows, stopping_at_publish

TXN_TIME = "2025-01-01 10:00:00"
# One record per violation type.
INVALID_RECORDS = {
    ("txns", "*", "malformed"): f"60,1,1,1,1,1,1,{TXN_TIME}",
    ("txns", "amount", "type"): f"61,1,1,1,1,1,10000000000.00,{TXN_TIME},FAILED,",
    ("txns", "bank_id", "required"): f"62,1,,1,1,1,1,{TXN_TIME},FAILED,",
    ("txns", "status", "status"): f"63,1,1,1,1,1,1,{TXN_TIME},PENDING,",
    ("txns", "txn_id", "unique"): f"7,1,1,1,1,1,1,{TXN_TIME},FAILED,",
    ("txns", "reason_id", "reference"): f"64,1,1,1,1,1,1,{TXN_TIME},FAILED,99",
    ("banks", "bank_name", "length"): "9," + "b" * 81,
    ("banks", "bank_name", "unique"): "10,Velmora Bank",
}


@pytest.fixture(scope="module")
def sound(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("sound"), valid_delivery())


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    records = valid_delivery()
    for (table, _, _), text in INVALID_RECORDS.items():
        records[table].append(text)
    return write_delivery(tmp_path_factory.mktemp("faulty"), records)


def test_rejected_or_interrupted_load_preserves_previous_version(
    spark, sound, faulty, tmp_path
):
    warehouse = str(tmp_path / "warehouse")
    loaded, rejected = load_deliveries(spark, [sound, faulty], warehouse)
    assert loaded.accepted and loaded.records == {
        k: len(v) for k, v in valid_delivery().items()
    }
    assert [tuple(row) for row in rejected.violations] == sorted(
        (*violation, 1) for violation in INVALID_RECORDS
    )
    assert rejected.live == loaded.live

    new_delivery = write_delivery(tmp_path / "newer", valid_delivery() | {"txns": []})
    with stopping_at_publish():
        load_deliveries(spark, [new_delivery], warehouse)
    star = read_warehouse(open_store(spark, warehouse))
    assert star.txns.count() == 5
    assert [name for _, name, _, _ in sorted(rows(star.users))] == EDGE_CASE_TEXTS

    load_deliveries(spark, [new_delivery], warehouse)
    assert read_warehouse(open_store(spark, warehouse)).txns.count() == 0


def test_file_with_swapped_columns_is_rejected(spark, tmp_path):
    source = write_delivery(tmp_path / "source", valid_delivery())
    (tmp_path / "source" / "devices_more.csv").write_text(
        "device_id,os_version,device_type\n"
    )
    attempts, analyses = report.load_and_analyse(
        spark, [source], str(tmp_path / "warehouse"), str(tmp_path / "report")
    )
    assert not attempts[0].accepted and "devices_more.csv" in attempts[0].bad_header
    assert analyses is None and not (tmp_path / "warehouse").exists()


def test_empty_source_directory_raises_instead_of_truncating_warehouse(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_deliveries(spark, [str(tmp_path)], str(tmp_path / "warehouse"))


def test_count_violations_supports_typed_tables(spark):
    star = make_star(
        spark, [payment(1), payment(1), payment(1, "failed", bank=99, user=None)]
    )
    counts = count_violations(star)
    assert counts.count() == 7 + 16 + 21 + 10 + 1 + 9 + 6
    assert sorted(format_rows(counts.where("violations > 0"))) == [
        "txns | bank_id | reference | 1",
        "txns | status | status | 1",
        "txns | txn_id | unique | 2",
        "txns | user_id | required | 1",
    ]


def test_quarantine_tracks_source_location_of_invalid_records(spark, faulty, tmp_path):
    records = quarantine.read_delivery_records(spark, faulty, delivery=3)
    version = quarantine.load_with_quarantine(records, str(tmp_path))
    quarantined = version.read(quarantine.QUARANTINE_TABLE).collect()
    assert sorted(
        (row.table_name, row.rule, row.record_text) for row in quarantined
    ) == sorted(
        (table, rule, text) for (table, _, rule), text in INVALID_RECORDS.items()
    )
    (malformed,) = (row for row in quarantined if row.rule == "malformed")
    assert (malformed.delivery, malformed.record_no) == (3, 6)
    assert malformed.file_name.endswith("/txns.csv")


def test_selection_filters_all_panels_but_not_filter_options(spark, sound, tmp_path):
    panels = dashboard.refresh_dashboard(
        spark, sound, str(tmp_path), Selection(["Zorvani Bank"])
    )
    assert format_rows(panels.read("kpi")) == ["1 | 1 | 0.0 | 10.00 | 1 | 0.0% | ₹10"]
    assert format_rows(panels.read("worst_bank")) == [
        "Zorvani Bank | 1 | 1 | 100.00 | 100.0%"
    ]
    assert format_rows(panels.read("pocket")) == ["1 | 100 | 10.00 | 1 | ₹10"]
    assert format_rows(panels.read("reasons")) == ["Issuer timeout | 1"]
    assert format_rows(panels.read("trends").select("period")) == ["02", "2025-03"]
    assert format_rows(panels.read("bars").select("label")) == [
        "Zorvani Bank",
        "Android 15",
        "Instant",
    ]
    assert format_rows(panels.read("heatmap").select("h02")) == ["None"] * 6 + ["100.0"]
    assert panels.read(dashboard.OPTIONS_TABLE).where("dimension = 'bank'").count() == 3

    empty_dashboard = dashboard.refresh_dashboard(
        spark, sound, str(tmp_path), Selection(modes=[])
    )
    assert empty_dashboard.tables.keys() == {dashboard.OPTIONS_TABLE, dashboard.AUDIT}
    assert empty_dashboard.notes == {"notice": dashboard.EMPTY_NOTICE}
