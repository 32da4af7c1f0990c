"""Tests for diffing two published reports."""

import pytest
from payrel.plans.report import publish_analyses
from payrel.plans.report_changes import diff_reports
from tests.support import make_star, payment, rows, format_rows

# The first payment's device has no version, which produces a null key.
BEFORE = [payment(1, device=4), payment(2, device=1), payment(3, device=2)]
AFTER = [payment(1, device=4), payment(2, "FAILED", device=1), payment(3, device=3)]


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    def publish_report(payments, *extra_analyses):
        target = str(tmp_path_factory.mktemp("report"))
        return publish_analyses(
            make_star(spark, payments), target, ["failure_by_device", *extra_analyses]
        )

    return publish_report(BEFORE), publish_report(AFTER, "status_summary")


def test_diff_lists_only_differing_rows_of_shared_analyses(reports):
    assert format_rows(
        diff_reports(*reports).drop("key3", "old_amount", "new_amount")
    ) == [
        "failure_by_device | Android | 15 | changed | 1 | 1 | 0.00 | 100.00",
        "failure_by_device | Android | 8 | removed | 1 | None | 0.00 | None",
        "failure_by_device | iOS | 18 | added | None | 1 | None | 0.00",
    ]


def test_diff_of_identical_reports_is_empty(reports):
    assert rows(diff_reports(reports[1], reports[1])) == []
