"""Tests for synthetic data: distributions, reproducibility and injected failure patterns."""

import datetime as dt
import math
from collections import Counter
from pathlib import Path
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc

from payrel.functions.draws import SeededRandom
from payrel.operators import analysis, risk
from payrel.operators.dashboard import build_payment_view
from payrel.operators.integrity import count_violations
from payrel.profile import load_profile
from payrel.queries import stand_ins
from payrel.sources.parquet import read_star
from payrel.synthesis import choices
from payrel.synthesis.dimensions import generate_dimensions, packaged_code_lists
from payrel.synthesis.payments import generate_transactions
from tests.support import rows, run_sql


def assert_counts_close(observed: Counter, expected: dict) -> None:
    """Assert that each count is within about five standard deviations of its expected value."""
    assert observed.keys() <= expected.keys()
    for key, mean in expected.items():
        assert abs(observed[key] - mean) <= 5 * math.sqrt(mean) + 5, key


def assert_matches_weights(values: list, weights: dict) -> None:
    scale = len(values) / sum(weights.values())
    assert_counts_close(
        Counter(values), {key: weight * scale for key, weight in weights.items()}
    )


@pytest.fixture(scope="module")
def stand_in(spark):
    dimensions = generate_dimensions(packaged_code_lists(spark))
    return dimensions.replacing(txns=generate_transactions(dimensions).cache())


def test_timestamps_follow_trend_and_hourly_traffic_curve(spark, sample_folder):
    times = [time for _, time in rows(stand_ins.with_txn_time(spark, sample_folder))]
    month_weights = Counter()
    for day in range(272):
        day_weight = min((day + 0.5) / 190.4, (271.5 - day) / 81.6)
        month_weights[(dt.date(2025, 1, 1) + dt.timedelta(day)).month] += day_weight
    hour_weights = (
        [0.3] * 6 + [0.8] * 3 + [1.4] * 3 + [1.6] * 3 + [1.5] * 4 + [1.7] * 4 + [0.7]
    )
    assert_matches_weights([time.month for time in times], month_weights)
    assert_matches_weights([time.hour for time in times], dict(enumerate(hour_weights)))
    assert_matches_weights([time.minute for time in times], dict.fromkeys(range(60), 1))
    assert_matches_weights([time.second for time in times], dict.fromkeys(range(60), 1))


def test_amounts_are_capped_log_normal_within_mode_range(spark, sample_folder):
    samples = rows(stand_ins.with_amount(spark, sample_folder))
    ranges = {
        "Instant": (10, 6000),
        "Prepaid": (10, 3000),
        "Debit": (100, 25_000),
        "Credit": (200, 60_000),
        "Portal": (500, 90_000),
    }
    for mode, (low, high) in ranges.items():
        normalized = [
            (float(amount) - low) / (high - low)
            for _, txn_mode, amount in samples
            if txn_mode == mode
        ]
        assert min(normalized) >= 0 and max(normalized) == 1
        for threshold in (0.02, 0.1, 0.2, 0.5, 0.999):
            ecdf = sum(value <= threshold for value in normalized) / len(normalized)
            assert (
                abs(ecdf - NormalDist().cdf(math.log(6 * threshold)))
                < 2.5 / len(normalized) ** 0.5
            )


def test_amount_is_null_for_mode_without_range(spark, odd_folder):
    samples = rows(stand_ins.with_amount(spark, odd_folder))
    assert {mode for _, mode, amount in samples if amount is None} == {"Voucher"}


def test_failure_reasons_are_sampled_by_additive_weights(spark, sample_folder):
    reason_by_txn = dict(rows(stand_ins.with_failure_reason(spark, sample_folder)))
    reasons = rows(run_sql(sample_folder, "FROM failure_reasons"))
    failures_sql = """
        SELECT txn_id, bank_name, mode_name, hour(txn_time)
        FROM txns NATURAL JOIN banks NATURAL JOIN payment_modes WHERE status = 'FAILED'"""
    observed, expected = Counter(), Counter()
    for txn_id, bank, mode, hour in rows(run_sql(sample_folder, failures_sql)):
        is_high_risk_bank = bank == "Zorvani Bank"
        is_night = hour < 5
        is_card = mode in ("Credit", "Debit")
        extra_weights = {
            "Issuer timeout": 4 * is_high_risk_bank + 1.5 * is_night,
            "Gateway fault": 2 * is_high_risk_bank,
            "Link dropped": 2.5 * is_night,
            "Funds short": 2 * is_card,
            "Code rejected": 1.5 * (is_card or mode == "Portal"),
            "Payer quit": mode == "Instant",
        }
        weights = {
            reason_id: 1 + extra_weights.get(text, 0) for reason_id, text in reasons
        }
        for group in ("all", bank, mode, hour):
            observed[group, reason_by_txn[txn_id]] += 1
            for reason_id, weight in weights.items():
                expected[group, reason_id] += weight / sum(weights.values())
    assert_counts_close(observed, expected)


def test_generated_dimensions_match_source_sizes_lookups_and_categories(
    spark, sample_folder
):
    generated = (
        stand_ins.generate_dimensions(spark, sample_folder).orderBy("id").collect()
    )
    star = read_star(spark, sample_folder)
    names = ("users", "merchants", "devices")
    users, merchants, devices = (
        [row for row in generated if row.table_name == name] for name in names
    )
    assert [user.id for user in users] == list(range(1, star.users.count() + 1))
    assert [merchant.id for merchant in merchants] == list(
        range(1, star.merchants.count() + 1)
    )
    assert [row[2:4] for row in devices] == [
        row[1:] for row in sorted(rows(star.devices))
    ]
    assert all(
        0 < len(user.label) <= 120 and 0 < len(user.detail) <= 80 for user in users
    )

    days = [dt.date(2022, 10, 1) + dt.timedelta(day) for day in range(1096)]
    signup_months = [user.signup_date.replace(day=1) for user in users]
    assert_matches_weights(signup_months, Counter(day.replace(day=1) for day in days))
    category_weights = {
        category: 1 for _, _, category in rows(star.merchants) if category is not None
    }
    assert_matches_weights(
        [merchant.detail for merchant in merchants], category_weights
    )


def test_payments_generated_from_edge_case_dimensions_satisfy_constraints(
    spark, odd_folder
):
    star = read_star(spark, odd_folder)
    generated = stand_ins.generate_transactions(spark, odd_folder)
    assert sorted(row[0] for row in rows(generated)) == list(
        range(1, star.txns.count() + 1)
    )
    assert (
        count_violations(star.replacing(txns=generated))
        .where("violations > 0")
        .isEmpty()
    )
    assert generated.where("(status = 'FAILED') = (reason_id IS NULL)").isEmpty()
    assert_matches_weights(
        [row[2] for row in rows(generated)], {bank: 1 for bank, _ in rows(star.banks)}
    )
    assert_matches_weights(
        [row[3] for row in rows(generated)], dict.fromkeys(range(1, 6), 1)
    )


@pytest.mark.parametrize("key", ["bank_name", "mode_name", "device", "hour"])
def test_failure_counts_match_risk_rule_probabilities(stand_in, key):
    scored = risk.score_failure_risk(build_payment_view(stand_in))
    groups = rows(scored.groupBy(key).agg(count_if("is_failed"), F.sum("p_fail")))
    assert_counts_close(
        Counter({key: n for key, n, _ in groups}),
        {key: mean for key, _, mean in groups},
    )


def test_analyses_detect_injected_patterns(stand_in):
    _, _, failed_pct, _ = rows(analysis.status_summary(stand_in))[1]
    segment, rest = rows(analysis.segment_vs_rest(stand_in))
    worst_hours = (
        analysis.failure_by_hour(stand_in).orderBy(desc(analysis.RATE_COLUMN)).take(3)
    )
    assert float(failed_pct) == pytest.approx(9.57, abs=0.36)
    assert float(segment[2]) == pytest.approx(83.6, abs=12.5) and rest[2] < 10
    assert rows(analysis.worst_bank_mode(stand_in))[0][:2] == ("Zorvani Bank", "Portal")
    assert rows(analysis.failure_by_device(stand_in))[0][:2] == ("Android", "8")
    assert {row.hour_of_day for row in worst_hours} == {0, 1, 2}


def test_generated_data_uses_custom_profile_names(spark):
    profile = load_profile(
        str(Path(__file__).parents[1] / "examples" / "india_retail.toml")
    )
    dimensions = generate_dimensions(packaged_code_lists(spark, profile))
    star = dimensions.replacing(txns=generate_transactions(dimensions, profile=profile))
    shares = {
        text: float(share) for text, _, share in rows(analysis.reason_share(star))
    }
    assert (
        rows(analysis.segment_vs_rest(star, profile.pocket))[0][0]
        == profile.pocket.label
    )
    assert [
        shares[text] for text in profile.code_lists["failure_reasons"]
    ] == pytest.approx([16.51, 17.23, 19.04, 13.12, 10.18, 11.82, 12.11], abs=1.6)


def test_generated_rows_depend_on_seed_not_partitioning(stand_in, monkeypatch):
    baseline = sorted(rows(generate_transactions(stand_in, 500)))
    monkeypatch.setattr(choices, "ROWS_PER_TASK", 70)
    assert sorted(rows(generate_transactions(stand_in, 500))) == baseline
    assert not set(rows(generate_transactions(stand_in, 500, seed=92))) & set(baseline)


def test_random_choice_is_consistent_across_lookup_strategies(spark, monkeypatch):
    def sample_indices(step):
        options = spark.range(50).selectExpr(f"id * {step} AS pick")
        sampled = choices.with_random_choice(
            spark.range(500), options, SeededRandom("id")
        )
        return sorted((key, choice // step) for key, choice in rows(sampled))

    dense = sample_indices(1)
    inlined = sample_indices(7)
    monkeypatch.setattr(choices, "MAX_INLINE_CHOICES", 10)
    assert dense == inlined == sample_indices(7)
