"""ML queries trained on stored payments. Predictive models are evaluated on held-out months."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from payrel.models import (
    failure_model,
    fallback_routes,
    forecast,
    merchant_clusters,
    party_effects,
    reasons,
    risk_factors,
    segments,
)
from payrel.operators.dashboard import enrich_transactions, build_payment_view
from payrel.sources.parquet import read_star
from payrel.sources.store import open_store
from payrel.workspace import scratch_folder

HELD_OUT_FROM = dt.date(2025, 8, 1)
FORECAST_FROM = dt.date(2025, 9, 1)


def fit_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate risk multipliers per bank, mode, device and hour, controlling for the others."""
    return risk_factors.fit_risk_factors(read_star(spark, folder))


def predict_failure(
    spark: SparkSession, folder: str, held_out_from: dt.date = HELD_OUT_FROM
) -> DataFrame:
    """Train and save a failure model on payments before ``held_out_from``, then score the rest."""
    view = build_payment_view(read_star(spark, folder))
    model_path = scratch_folder(spark, "model")
    is_train = to_date("txn_time") < held_out_from
    failure_model.train_failure_model(view.where(is_train), model_path)
    scored = failure_model.predict_failure(
        view.where(~is_train), open_store(spark, model_path)
    )
    return scored.select("txn_id", "is_failed", "p_fail")


def infer_missing_reasons(
    spark: SparkSession, folder: str, held_out_from: dt.date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the reason for unlabeled failures and for all failures in the holdout period."""
    failures = enrich_transactions(read_star(spark, folder)).where("is_failed")
    is_train = (to_date("txn_time") < held_out_from) & col("reason_text").isNotNull()
    predicted = reasons.predict_reasons(
        failures.where(is_train), failures.where(~is_train)
    )
    return predicted.selectExpr(
        "txn_id", "reason_text AS known_reason", "predicted_reason"
    )


def learn_failure_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Learn failure segments, store them with their rules, and return each route's segment."""
    draft = open_store(spark, scratch_folder(spark, "segments")).draft()
    cells = draft.replace(
        "segments", segments.learn_failure_segments(read_star(spark, folder))
    )
    draft.replace("rules", segments.describe_segments(cells))
    return draft.publish().read("segments").drop("rule")


def failure_segment_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the learned segments as human-readable rules for on-call engineers."""
    return segments.describe_segments(
        segments.learn_failure_segments(read_star(spark, folder))
    )


def cluster_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Group merchants into five clusters with similar failure profiles."""
    return merchant_clusters.cluster_merchants(read_star(spark, folder))


def user_merchant_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate merchant success rates adjusted for user effects, and vice versa."""
    return party_effects.estimate_user_merchant_effects(read_star(spark, folder).txns)


def forecast_daily_failures(
    spark: SparkSession, folder: str, first_day: dt.date = FORECAST_FROM
) -> DataFrame:
    """Forecast 30 days of payment and failure counts per bank as an alerting baseline."""
    return forecast.forecast_daily_failures(read_star(spark, folder), first_day)


def learn_fallback_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Learn which mode, bank and retry delay to recommend for each type of failure."""
    return fallback_routes.learn_fallback_routes(read_star(spark, folder))
