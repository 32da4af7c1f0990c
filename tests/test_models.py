"""Test the models against brute-force results, their defining equations or held-out payments."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, to_date

from payrel.models import failure_model, fallback_routes, forecast, merchant_clusters
from payrel.models.reasons import predict_reasons
from payrel.models.risk_factors import fit_risk_factors
from payrel.models.segments import (
    SEGMENT_KEYS,
    learn_failure_segments,
    describe_segments,
)
from payrel.operators.bank_history import rate_change_points
from payrel.operators.dashboard import enrich_transactions, build_payment_view
from payrel.queries import banks, learning
from payrel.queries.sql_parts import FAILURE_COUNT, PAYMENT_VIEW
from payrel.sources.parquet import read_star
from tests.support import (
    assert_same_rows,
    make_star,
    payment,
    rows,
    run_sql,
    format_rows,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def make_payments(*groups):
    """Build payments from (total count, failure count, payment kwargs) tuples."""
    outcomes = [
        ("FAILED" if i < failed else "SUCCESS", overrides)
        for total, failed, overrides in groups
        for i in range(total)
    ]
    return [
        payment(i, status, **overrides)
        for i, (status, overrides) in enumerate(outcomes)
    ]


# Model name -> (learned columns, reference SQL). The remaining columns must match the SQL exactly.
DETERMINISTIC_OUTPUTS = {
    "predict_failure": (
        ["p_fail"],
        f"SELECT txn_id, status = 'FAILED' FROM {PAYMENT_VIEW} WHERE txn_time >= '2025-08-01'",
    ),
    "infer_missing_reasons": (
        ["predicted_reason"],
        f"""SELECT txn_id, reason_text FROM {PAYMENT_VIEW} NATURAL LEFT JOIN failure_reasons
            WHERE status = 'FAILED' AND (txn_time >= '2025-08-01' OR reason_text IS NULL)""",
    ),
    "learn_failure_segments": (
        ["segment", "segment_rate"],
        f"SELECT {', '.join(SEGMENT_KEYS)}, count(*), {FAILURE_COUNT} FROM {PAYMENT_VIEW} GROUP BY ALL",
    ),
    "cluster_merchants": (
        ["cluster"],
        f"SELECT merchant_id, count(*) AS n, {FAILURE_COUNT} FROM txns GROUP BY ALL HAVING n > 50",
    ),
}


@pytest.mark.parametrize("name", DETERMINISTIC_OUTPUTS)
def test_model_returns_expected_rows_for_edge_case_data(spark, odd_folder, name):
    learned_columns, sql = DETERMINISTIC_OUTPUTS[name]
    result = getattr(learning, name)(spark, odd_folder).toArrow()
    assert_same_rows(
        rows(result.drop_columns(learned_columns)), rows(run_sql(odd_folder, sql))
    )
    assert all(result[column].null_count == 0 for column in learned_columns)


def assert_factors_explain_the_failures(star):
    fitted = {row[:2]: row[2:] for row in rows(fit_risk_factors(star))}
    routes = build_payment_view(star).select(
        "bank_name", "mode_name", "device", "hour", "is_failed"
    )
    totals = Counter()
    failures = Counter()
    risks = Counter()
    for bank, mode, device, hour, failed in rows(routes):
        features = {
            "base": "all",
            "bank": bank,
            "mode": mode,
            "device": device,
            "hour": f"{hour:02}",
        }
        risk = np.prod([fitted[label][2] for label in features.items()])
        for label in features.items():
            totals[label] += 1
            failures[label] += failed
            risks[label] += risk
    assert {label: row[:2] for label, row in fitted.items()} == {
        label: (totals[label], failures[label]) for label in totals
    }
    assert dict(risks) == pytest.approx(dict(failures), rel=0, abs=1e-6)
    for dimension in ("bank", "mode", "device", "hour"):
        _, reference_label = min(
            (-n, label) for label, n in failures.items() if label[0] == dimension
        )
        assert fitted[reference_label][2] == (1 if failures[reference_label] else 0)
    assert all(factor == 0 for _, failed, factor in fitted.values() if not failed)


def test_fitted_risks_sum_to_observed_failures_per_label(spark, any_folder):
    assert_factors_explain_the_failures(read_star(spark, any_folder))


@pytest.mark.parametrize(
    "groups",
    [
        [(5, 0, {})],
        [(5, 2, {}), (5, 0, {"bank": 2})],
        [(20, 5, {}), (10, 4, {"bank": 2, "mode": 2, "device": 2})],
        [(20, 5, {}), (10, 4, {"bank": 2, "mode": 2}), (10, 0, {"bank": 2})],
    ],
    ids=[
        "no failures",
        "one failing route",
        "labels that go together",
        "no finite solution",
    ],
)
def test_risk_factors_handle_degenerate_data(spark, groups):
    assert_factors_explain_the_failures(make_star(spark, make_payments(*groups)))


def test_failure_model_beats_constant_baseline_on_holdout(spark, sample_folder):
    scored = to_pandas(learning.predict_failure(spark, sample_folder))
    ((base_rate, holdout_count),) = rows(
        run_sql(
            sample_folder,
            """SELECT avg((status = 'FAILED')::INT) FILTER (txn_time < '2025-08-01'),
                      count(*) FILTER (txn_time >= '2025-08-01') FROM txns""",
        )
    )
    failed = scored["is_failed"]
    risk = scored["p_fail"]
    auc = (risk.rank()[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()
    assert len(scored) == holdout_count and risk.between(0, 1).all()
    assert auc >= 0.62
    assert ((risk - failed) ** 2).mean() < ((base_rate - failed) ** 2).mean()


def test_failure_model_handles_unseen_ids_and_outlier_years(spark, tmp_path):
    outliers = [(1, 0, {"time": f"{year}-01-06 12:00:00"}) for year in (1025, 9025)]
    train_star = make_star(
        spark, make_payments((200, 100, {"bank": 3}), (200, 10, {"user": 2}), *outliers)
    )
    model = failure_model.train_failure_model(
        build_payment_view(train_star), str(tmp_path)
    )
    new_txns = [
        payment(1, bank=3),
        payment(2, user=2),
        payment(3, user=9, merchant=9, bank=4, mode=5),
    ]
    scored = failure_model.predict_failure(
        build_payment_view(make_star(spark, new_txns)), model
    )
    risks = dict(rows(scored.select("txn_id", "p_fail")))
    assert 0 < risks[2] < risks[3] < risks[1] < 1


def test_inferred_reasons_beat_majority_class_baseline(spark, sample_folder):
    inferred = to_pandas(learning.infer_missing_reasons(spark, sample_folder))
    ((majority_class, expected_count),) = rows(
        run_sql(
            sample_folder,
            """SELECT mode(reason_text) FILTER (txn_time < '2025-08-01'),
                      count(*) FILTER (txn_time >= '2025-08-01' OR reason_text IS NULL)
               FROM txns NATURAL LEFT JOIN failure_reasons WHERE status = 'FAILED'""",
        )
    )
    labelled = inferred.dropna(subset="known_reason")
    accuracy = (labelled["predicted_reason"] == labelled["known_reason"]).mean()
    assert (
        len(inferred) == expected_count and inferred["predicted_reason"].notna().all()
    )
    assert accuracy >= (labelled["known_reason"] == majority_class).mean() + 0.04


def test_predict_reasons_with_one_or_zero_training_examples(spark):
    view = enrich_transactions(make_star(spark, [payment(1, "FAILED", reason=2)]))
    assert predict_reasons(view, view).first().predicted_reason == "Issuer timeout"
    assert predict_reasons(view.limit(0), view).first().predicted_reason is None


def test_segments_are_axis_aligned_and_explain_more_variance_than_bank(
    spark, sample_folder
):
    cells = to_pandas(learning.learn_failure_segments(spark, sample_folder))
    overall_rate = cells["failed"].sum() / cells["total"].sum()

    def compute_gain(key):
        groups = cells.groupby(key)[["total", "failed"]].sum()
        return (
            groups["total"] * (groups["failed"] / groups["total"] - overall_rate) ** 2
        ).sum()

    rates = cells.groupby("segment")["segment_rate"].first()
    assert list(rates.index) == list(range(1, len(rates) + 1)) and len(rates) <= 16
    assert rates.is_monotonic_decreasing
    assert compute_gain("segment") >= 1.5 * compute_gain("bank_name")
    for segment_id, members in cells.groupby("segment"):
        matches_segment = np.all(
            [cells[key].isin(members[key]) for key in SEGMENT_KEYS], axis=0
        )
        assert matches_segment.sum() == len(members)
        assert rates[segment_id] == members["failed"].sum() / members["total"].sum()


def test_segment_rules_omit_irrelevant_features(spark):
    routes = [{"bank": bank, "mode": mode} for bank in (1, 2, 3) for mode in (1, 2)][
        :-1
    ]
    star = make_star(
        spark,
        make_payments(*((8, 4 * (route["bank"] == 3), route) for route in routes)),
    )
    assert format_rows(describe_segments(learn_failure_segments(star))) == [
        "1 | 8 | 0.5 | bank_name in (Zorvani Bank)",
        "2 | 32 | 0.0 | bank_name not in (Zorvani Bank)",
    ]


def test_merchant_clusters_are_compact_and_converged(spark, sample_folder):
    result = to_pandas(learning.cluster_merchants(spark, sample_folder)).set_index(
        "merchant_id"
    )
    sql = """
        FROM txns NATURAL LEFT JOIN failure_reasons
        QUALIFY count(*) OVER (PARTITION BY merchant_id) > 50"""
    txns = run_sql(sample_folder, sql).to_pandas()
    reasons = pd.get_dummies(txns["reason_text"].where(txns["status"] == "FAILED"))
    profiles = reasons.groupby(txns["merchant_id"]).mean()
    clusters = result["cluster"][profiles.index]
    centroids = profiles.groupby(clusters).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(profiles)), clusters - 1]
    assert (
        result["total_txns"].to_dict() == txns["merchant_id"].value_counts().to_dict()
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (
        assigned_distances.sum()
        <= 0.7 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_few_distinct_profiles_get_one_cluster_each(spark, profiles):
    groups = [(51, i % profiles, {"merchant": i, "reason": 1}) for i in range(12)]
    result = rows(
        merchant_clusters.cluster_merchants(make_star(spark, make_payments(*groups)))
    )
    assert {cluster for *_, cluster in result} == set(range(1, profiles + 1))
    assert len({(failed, cluster) for _, _, failed, cluster in result}) == profiles


def test_user_merchant_effects_match_closed_form_ridge_solution(spark, any_folder):
    sql = "SELECT user_id, merchant_id, (status <> 'FAILED')::INT FROM txns"
    outcomes = rows(run_sql(any_folder, sql))
    mean = np.mean([success for _, _, success in outcomes])
    party_index = defaultdict(lambda: len(party_index))
    pairs = [
        [party_index["user", user], party_index["merchant", merchant]]
        for user, merchant, _ in outcomes
    ]
    gram = np.zeros((len(party_index),) * 2)
    residual_sums = np.zeros(len(party_index))
    for pair, (_, _, success) in zip(pairs, outcomes, strict=True):
        gram[np.ix_(pair, pair)] += 1
        residual_sums[pair] += success - mean
    effects = np.linalg.solve(gram + 20 * np.eye(len(party_index)), residual_sums)
    assert_same_rows(
        rows(learning.user_merchant_effects(spark, any_folder)),
        [
            (*party, int(gram[i, i]), float(mean + effects[i]))
            for party, i in party_index.items()
        ],
    )


def test_forecast_is_within_tolerance_on_holdout_month(spark, sample_folder):
    daily_forecast = to_pandas(learning.forecast_daily_failures(spark, sample_folder))
    totals = daily_forecast.drop(columns="day").groupby("bank_name").sum()
    september_sql = (
        f"SELECT count(*), {FAILURE_COUNT} FROM txns WHERE month(txn_time) = 9"
    )
    assert len(daily_forecast) == 30 * len(totals)
    assert [tuple(totals.sum()[:2])] == rows(run_sql(sample_folder, september_sql))
    assert (
        daily_forecast["forecast_failed"]
        .between(0, daily_forecast["forecast_txns"])
        .all()
    )
    for measure, tolerance in (("txns", 0.25), ("failed", 0.35)):
        actual = totals[f"actual_{measure}"]
        assert (
            totals[f"forecast_{measure}"] - actual
        ).abs().sum() <= tolerance * actual.sum()


def test_forecast_does_not_leak_future_data(spark, odd_folder):
    star = read_star(spark, odd_folder)
    first_day = dt.date(2025, 9, 1)
    train_star = star.replacing(txns=star.txns.where(to_date("txn_time") < first_day))
    with_future, without_future = (
        rows(
            forecast.forecast_daily_failures(dataset, first_day).drop(
                "actual_txns", "actual_failed"
            )
        )
        for dataset in (star, train_star)
    )
    assert_same_rows(with_future, without_future)
    assert all(0 <= failed <= total < 1e6 for *_, total, failed in with_future)


def test_fallback_recommends_successful_route_per_failure_reason(spark):
    txns = []
    for user in range(240):
        bank = 1 + user % 2
        mode = 1 + user // 2 % 2
        minute = 10 * (user // 4 % 2)
        reason = 1 + user // 8 % 2
        succeeds = mode == 2 if reason == 1 else bank == 2 and minute == 10
        retry = ("SUCCESS" if succeeds else "FAILED", f"2025-01-06 12:{minute:02}:30")
        txns.append(payment(2 * user, "FAILED", user=user, reason=reason))
        txns.append(payment(2 * user + 1, *retry, user=user, bank=bank, mode=mode))
    funds, timeout = sorted(
        fallback_routes.learn_fallback_routes(make_star(spark, txns)).collect()
    )
    assert (funds.reason_text, funds.offer_mode, funds.retries) == (
        "Funds short",
        "Credit",
        120,
    )
    assert (timeout.offer_bank, timeout.wait_seconds) == ("Kelmira Bank", 300)
    assert timeout.observed_success == 0.25 < timeout.expected_success < 1


def test_fallback_depends_on_device_and_includes_same_bank_option(spark):
    txns = []
    for user in range(480):
        bank = 1 + user % 2
        mode = 1 + user // 2 % 2
        device = 1 + user // 4 % 2
        succeeds = mode == device and (bank == 2 or user // 8 % 2 == 0)
        retry = ("SUCCESS" if succeeds else "FAILED", "2025-01-06 12:00:30")
        txns.append(payment(2 * user, "FAILED", user=user, device=device))
        txns.append(
            payment(
                2 * user + 1, *retry, user=user, bank=bank, mode=mode, device=device
            )
        )
    offers = fallback_routes.learn_fallback_routes(make_star(spark, txns))
    assert sorted(
        format_rows(
            offers.select("device", "offer_bank", "offer_mode", "same_bank_mode")
        )
    ) == [
        "Android 15 | Kelmira Bank | Instant | Instant",
        "Android 8 | Kelmira Bank | Credit | Credit",
    ]
    for offer in offers.collect():
        assert (
            offer.observed_success
            == 0.375
            < offer.same_bank_success
            < offer.expected_success
        )


def test_holdout_retry_failure_rate_decreases_with_offer_adherence(
    spark, sample_folder
):
    star = read_star(spark, sample_folder)
    is_train = to_date("txn_time") < dt.date(2025, 7, 1)
    offers = fallback_routes.learn_fallback_routes(
        star.replacing(txns=star.txns.where(is_train))
    )
    holdout_df = fallback_routes.count_retry_outcomes(
        star.replacing(txns=star.txns.where(~is_train))
    )
    match_count_expr = (
        "int(mode = offer_mode) + int(bank = offer_bank) + int(wait = wait_seconds)"
    )
    failure_rates = dict(
        rows(
            holdout_df.join(offers, list(fallback_routes.FAILURE_KEYS))
            .groupBy(expr(f"least({match_count_expr}, 2)"))
            .agg(expr("sum(failed) / sum(total)"))
        )
    )
    assert failure_rates[2] < failure_rates[1] < failure_rates[0]


def brute_force_periods(days):
    def chi_square(split):
        segments = days[:split], days[split:]
        observed = np.array(
            [[sum(day[i] for day in segment) for i in (1, 2)] for segment in segments]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        return ((observed - expected) ** 2 / expected).sum() if expected.all() else 0

    best_split = max(range(14, len(days) - 13), key=chi_square, default=None)
    if best_split is None or chi_square(best_split) <= 30:
        return [
            (
                days[0][0],
                days[-1][0],
                sum(failed + succeeded for _, failed, succeeded in days),
            )
        ]
    return brute_force_periods(days[:best_split]) + brute_force_periods(
        days[best_split:]
    )


def test_change_points_match_brute_force(spark, any_folder):
    sql = f"""
        SELECT bank_name, txn_time::DATE, {FAILURE_COUNT}, count(*) - {FAILURE_COUNT}
        FROM txns NATURAL JOIN banks GROUP BY ALL ORDER BY ALL"""
    histories = defaultdict(list)
    for bank, *day in rows(run_sql(any_folder, sql)):
        histories[bank].append(day)
    assert_same_rows(
        [row[:-1] for row in rows(banks.rate_change_points(spark, any_folder))],
        [
            (bank, *period)
            for bank, days in histories.items()
            for period in brute_force_periods(days)
        ],
    )


def test_change_point_ties_resolve_to_earliest_split(spark):
    days = [f"{dt.date(2025, 1, 1) + dt.timedelta(day)} 12:00:00" for day in range(34)]
    groups = [(40, 40 * (14 <= i < 20), {"time": time}) for i, time in enumerate(days)]
    assert sorted(
        format_rows(rate_change_points(make_star(spark, make_payments(*groups))))
    ) == [
        "Velmora Bank | 2025-01-01 | 2025-01-14 | 560 | 0.00",
        "Velmora Bank | 2025-01-15 | 2025-02-03 | 800 | 30.00",
    ]
