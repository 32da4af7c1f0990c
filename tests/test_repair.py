"""Tests for lake repair: audit tables, placeholder rows and atomic publishing."""

import pytest
from payrel.plans import repair
from payrel.schema import TABLES
from payrel.sources.parquet import read_lake
from payrel.sources.store import open_store
from tests.support import rows, stopping_at_publish


@pytest.fixture(scope="module")
def repaired(spark, odd_folder, tmp_path_factory):
    return repair.repair_lake(
        read_lake(spark, odd_folder), str(tmp_path_factory.mktemp("star"))
    )


def test_row_counts_reconcile_with_source_lake(spark, odd_folder, repaired):
    lake = read_lake(spark, odd_folder)
    counts = {
        name: table_counts
        for name, *table_counts in rows(repaired.read(repair.COUNTS_TABLE))
    }
    rejected_counts, placeholder_counts = (
        dict(rows(repaired.read(name).groupBy("table_name").count()))
        for name in (repair.REJECTED_TABLE, repair.PLACEHOLDERS_TABLE)
    )
    for table in TABLES:
        num_retained, num_merged, num_rejected = counts[table.name]
        assert num_retained + num_merged + num_rejected == lake[table].count()
        assert (
            num_retained + placeholder_counts.get(table.name, 0)
            == repaired.read(table.name).count()
        )
        assert num_rejected == rejected_counts.get(table.name, 0)
    assert all(counts["txns"])


def test_rejected_rows_include_rejection_reason(repaired):
    reasons = repaired.read(repair.REJECTED_TABLE).select(
        "table_name", "row_id", "reason"
    )
    rejected_banks = sorted(row[1:] for row in rows(reasons) if row[0] == "banks")
    assert rejected_banks == [(1, "required"), (4, "unique"), (5, "unique")]
    assert {"conflict", "status", "length"} < {reason for _, _, reason in rows(reasons)}


def test_placeholder_name_does_not_collide_with_existing_names(repaired):
    names = dict(rows(repaired.read("banks")))
    assert (names[1], names[4], names[2]) == ("Twin Bank", "Unknown 2", "Unknown2 2")


def test_rerun_replaces_all_tables_atomically(spark, empty_folder, tmp_path):
    target = str(tmp_path)
    lake = read_lake(spark, empty_folder)
    draft = open_store(spark, target).draft()
    draft.replace("banks", spark.range(1))
    draft.publish()
    with stopping_at_publish():
        repair.repair_lake(lake, target)
    assert open_store(spark, target).read("banks").count() == 1
    assert repair.repair_lake(lake, target).read("banks").count() == 0
