"""Test the dashboard's stored aggregate and ingestion audit using synthetic data."""

import pytest
from payrel.operators.dashboard import SELECT_ALL, Selection
from payrel.plans.dashboard import (
    FIGURES_TABLE,
    refresh_dashboard,
    compute_selection_metrics,
)
from tests.odd_tables import csv_line, valid_delivery, write_delivery
from tests.support import parse_timestamp, payment, rows_read, format_rows

NUM_PAYMENTS = 5000


@pytest.fixture
def source(tmp_path):
    txns = (
        payment(i, ("FAILED", "SUCCESS")[i % 2], bank=1 + i % 2)
        for i in range(NUM_PAYMENTS)
    )
    return write_delivery(
        tmp_path / "csv", valid_delivery() | {"txns": list(map(csv_line, txns))}
    )


def panel_totals(cells, panel):
    metrics_df = compute_selection_metrics(cells, SELECT_ALL).where(
        f"panel = '{panel}'"
    )
    return dict(metrics_df.select("label", "total").collect())


def append(path, *lines):
    with path.open("a") as file:
        file.writelines(f"{line}\n" for line in lines)


def test_payments_are_scanned_once_for_panels_audit_and_all_selections(
    spark, source, tmp_path
):
    versions = []

    def refresh(selection):
        versions.append(
            refresh_dashboard(spark, source, str(tmp_path / "panels"), selection)
        )

    assert (
        NUM_PAYMENTS
        < rows_read(spark, lambda: refresh(SELECT_ALL))
        < 1.1 * NUM_PAYMENTS
    )
    assert (
        rows_read(spark, lambda: refresh(Selection(["Velmora Bank"])))
        < 0.1 * NUM_PAYMENTS
    )
    assert [
        format_rows(version.read(FIGURES_TABLE).where("panel = 'kpi'"))
        for version in versions
    ] == [
        ["kpi | all | 5000 | 2500 | 50.00 | 25000.00"],
        ["kpi | all | 2500 | 2500 | 100.00 | 25000.00"],
    ]
