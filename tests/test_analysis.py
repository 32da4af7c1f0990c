"""Test diagnostic analyses and dashboard panels against hand-checked values and row order."""

import pytest

from payrel.operators import analysis, dashboard, risk
from payrel.operators.dashboard import Selection
from payrel.plans import report
from payrel.plans.write_up import build_write_up
from payrel.profile import Pocket
from tests.support import make_star, payment, rows, format_rows

# Covers both boundaries of the overnight segment, a month without payments, a failure without a
# reason, a bank without failures and tied failure rates.
SAMPLE_PAYMENTS = [
    payment(
        1,
        "FAILED",
        "2025-01-06 00:00:00",
        "1000.00",
        bank=3,
        mode=4,
        device=2,
        reason=2,
    ),
    payment(
        2, "FAILED", "2025-01-06 02:59:59", "250.50", bank=3, mode=4, device=1, reason=2
    ),
    payment(3, "SUCCESS", "2025-01-07 01:30:00", "99.99", bank=3, mode=1, device=2),
    payment(
        4, "FAILED", "2025-01-07 03:00:00", "500.00", bank=3, mode=4, device=2, reason=3
    ),
    payment(5, "SUCCESS", "2025-01-31 23:59:59", "2000.00", bank=3, mode=2, device=3),
    payment(6, "SUCCESS", "2025-02-01 00:00:00", "10.00", bank=1, mode=1, device=3),
    payment(
        7, "SUCCESS", "2025-02-02 12:00:00", "20.00", bank=1, mode=1, device=4, reason=1
    ),
    payment(
        8, "FAILED", "2025-02-03 12:30:00", "300.25", bank=2, mode=2, device=3, reason=1
    ),
    payment(9, "SUCCESS", "2025-04-07 02:15:00", "40.00", bank=2, mode=3, device=4),
    payment(10, "FAILED", "2025-04-08 19:00:00", "60.00", bank=2, mode=5, device=1),
    payment(11, "SUCCESS", "2025-04-09 19:30:00", "70.00", bank=1, mode=5, device=1),
    payment(12, "SUCCESS", "2025-04-13 09:00:00", "80.00", bank=2, mode=1, device=4),
]
EXPECTED = {
    "status_summary": ["SUCCESS | 7 | 58.33 | 2319.99", "FAILED | 5 | 41.67 | 2110.75"],
    "failure_by_bank": [
        "Zorvani Bank | 5 | 3 | 60.00 | 1750.50",
        "Kelmira Bank | 4 | 2 | 50.00 | 360.25",
        "Velmora Bank | 3 | 0 | 0.00 | None",
    ],
    "failure_by_mode": [
        "Portal | 3 | 100.00",
        "Credit | 2 | 50.00",
        "Prepaid | 2 | 50.00",
        "Debit | 1 | 0.00",
        "Instant | 4 | 0.00",
    ],
    "failure_by_device": [
        "Android | 15 | 3 | 66.67",
        "Android | 8 | 3 | 66.67",
        "iOS | 18 | 3 | 33.33",
        "Web | None | 3 | 0.00",
    ],
    "failure_by_hour": [
        "0 | 2 | 50.00",
        "1 | 1 | 0.00",
        "2 | 2 | 50.00",
        "3 | 1 | 100.00",
        "9 | 1 | 0.00",
        "12 | 2 | 50.00",
        "19 | 2 | 50.00",
        "23 | 1 | 0.00",
    ],
    "failure_by_hour_weekday": [
        "0 | Mon | 100.00",
        "0 | Sat | 0.00",
        "1 | Tue | 0.00",
        "2 | Mon | 50.00",
        "3 | Tue | 100.00",
        "9 | Sun | 0.00",
        "12 | Mon | 100.00",
        "12 | Sun | 0.00",
        "19 | Tue | 100.00",
        "19 | Wed | 0.00",
        "23 | Fri | 0.00",
    ],
    "worst_bank_mode": [],
    "worst_bank_device": [],
    "segment_vs_rest": [
        "Zorvani + Android + 12-3am | 3 | 66.67 | 1250.50",
        "Everything else | 9 | 33.33 | 860.25",
    ],
    "monthly_change": [
        "2025-01-01 | 5 | 60.00 | None | None",
        "2025-02-01 | 3 | 33.33 | 60.00 | -26.67",
        "2025-04-01 | 4 | 25.00 | 33.33 | -8.33",
    ],
    "reason_share": [
        "Issuer timeout | 2 | 50.00",
        "Funds short | 1 | 25.00",
        "Link dropped | 1 | 25.00",
    ],
}


@pytest.fixture(scope="module")
def star(spark):
    return make_star(spark, SAMPLE_PAYMENTS)


@pytest.fixture(scope="module")
def view(star):
    return dashboard.enrich_transactions(star)


@pytest.mark.parametrize("name", EXPECTED)
def test_analysis_returns_expected_rows(star, name):
    assert format_rows(report.run_analyses(star, [name])[name]) == EXPECTED[name]


def test_published_report_preserves_columns_and_row_order(star, tmp_path):
    version = report.publish_analyses(star, str(tmp_path))
    assert {
        name: format_rows(version.read(name)) for name in version.tables
    } == EXPECTED


def test_segment_vs_rest_accepts_custom_segment(star):
    segment = Pocket("Monday portal", {"weekday": ["Mon"], "mode_name": ["Portal"]})
    assert format_rows(
        report.run_analyses(star, pocket=segment)["segment_vs_rest"]
    ) == [
        "Monday portal | 2 | 100.00 | 1250.50",
        "Everything else | 10 | 30.00 | 860.25",
    ]


def test_write_up_reports_metrics(star):
    findings = format_rows(build_write_up(star))
    assert findings[:2] == [
        "headline | 5 of 12 payments failed (41.67%), worth ₹2,111.",
        "extremes | The worst bank is Zorvani Bank at 60.00%, with 82.9% of the failed value;"
        " the best is Velmora Bank at 0.00%.",
    ]
    assert findings[-2:] == [
        "pocket | Zorvani + Android + 12-3am: 66.67% of 3 payments failed, worth ₹1,250.",
        "reason | The commonest reason is 'Issuer timeout', with 50.00% of the failures that"
        " state one.",
    ]


def test_write_up_ends_with_recommendations(star):
    assert format_rows(build_write_up(star, min_txns=1))[-3:] == [
        "recommendation | Add an overnight fallback route for Zorvani Bank / Portal: 100.00% of"
        " these 2 payments failed, 58.33 points above the overall rate, which hit 1 users and lost"
        " ₹1,250; look first at 'Issuer timeout'.",
        "recommendation | Escalate the overnight failures of Zorvani Bank: 66.67% of these 3"
        " payments failed, 25.00 points above the overall rate, which hit 1 users and lost ₹1,250;"
        " look first at 'Issuer timeout'.",
        "recommendation | Prompt the users of version 15 to update: 66.67% of these 3 payments"
        " failed, 25.00 points above the overall rate, which hit 1 users and lost ₹310; look first"
        " at 'Issuer timeout'.",
    ]


def test_callout_compares_segment_with_selection_and_platform(view):
    selections = {
        "suspect": Selection(["Zorvani Bank"]),
        "other": Selection(["Velmora Bank"]),
    }
    assert format_rows(dashboard.pocket_callout(view, selections)) == [
        "suspect | 3 | 67 | 1250.50 | 2 | 50 | 9 | 33 | Zorvani + Android + 12-3am: 67% of 3"
        " payments failed, worth ₹1,250, against 33% on the rest of the platform."
    ]


def test_worst_pairs_require_over_fifty_payments_and_break_ties_by_name(spark):
    pairs = [(bank, mode) for bank in (1, 2, 3) for mode in (1, 2, 3, 4)]
    routes = [pair for pair in pairs for _ in range(50 if pair == (2, 2) else 51)]
    txns = [
        payment(i, "FAILED", bank=bank, mode=mode)
        for i, (bank, mode) in enumerate(routes)
    ]
    worst_pairs = [
        row[:2] for row in rows(analysis.worst_bank_mode(make_star(spark, txns)))
    ]
    assert len(worst_pairs) == 10 and worst_pairs == sorted(worst_pairs)
    assert (worst_pairs[0], worst_pairs[-1]) == (
        ("Kelmira Bank", "Debit"),
        ("Zorvani Bank", "Instant"),
    )


def test_dashboard_summary_metrics(view):
    assert format_rows(dashboard.kpi_summary(view)) == ["12 | 5 | 58.3 | 2110.75"]
    assert format_rows(dashboard.worst_group(view)) == ["Zorvani Bank | 5 | 3 | 60.00"]
    assert format_rows(dashboard.summarize_segment(view)) == ["3 | 67 | 1250.50"]


def test_breakdown_sorts_ascending_and_flags_all_ties_for_worst(view):
    assert format_rows(
        dashboard.ranked_breakdown(view).where("dimension = 'device'")
    ) == [
        "device | Web | 3 | 0 | 0.00 | False",
        "device | iOS 18 | 3 | 1 | 33.33 | False",
        "device | Android 15 | 3 | 2 | 66.67 | True",
        "device | Android 8 | 3 | 2 | 66.67 | True",
    ]


def test_heatmap_includes_weekdays_without_payments(view):
    grid = {weekday: rates for weekday, *rates in rows(dashboard.failure_heatmap(view))}
    assert list(grid) == ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    assert grid["Mon"][:3] == [100, None, 50]
    assert grid["Thu"] == [None] * 24


def test_selection_without_failures_has_zero_loss_and_no_segment(view):
    no_failures_df = dashboard.filter_view(
        view, Selection(banks=["Velmora Bank", "No Such Bank"])
    )
    assert format_rows(dashboard.kpi_summary(no_failures_df)) == [
        "3 | 0 | 100.0 | 0.00"
    ]
    assert format_rows(dashboard.summarize_segment(no_failures_df)) == []
    assert format_rows(dashboard.reason_counts(no_failures_df)) == []


def test_empty_selection_returns_no_rows(view):
    assert (
        format_rows(
            dashboard.kpi_summary(dashboard.filter_view(view, Selection(modes=[])))
        )
        == []
    )


def test_risk_factors_compound_up_to_cap(view):
    risks = dict(rows(risk.score_failure_risk(view).select("txn_id", "p_fail")))
    assert [risks[i] for i in (1, 4, 5, 7)] == pytest.approx(
        [0.9, 0.66759, 0.2057, 0.04675]
    )
