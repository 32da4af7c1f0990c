"""Recommend fallback routes for failed payments based on past retries.

A retry has three dimensions: mode, bank and wait time. Its risk of failing again is a product of
factors for the mode, the bank and their interaction; for the device and its interaction with the
mode; and, conditional on the previous failure reason, for the wait time and for whether the mode
and bank changed. Users chose their own retries, so the data is observational: treat the
recommendations as starting points for an experiment, not as causal findings.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    from_json,
    least,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from payrel.functions.clock import seconds_between
from payrel.models.terms import TERMS_COLUMN, fit_factors, build_term, build_vocabulary
from payrel.operators.retries import link_retries
from payrel.operators.tallies import aggregate_payments, with_labels
from payrel.schema import REASONS, ROUTE_LOOKUPS
from payrel.star import Star
from payrel.workspace import checkpoint

FAILURE_KEYS = ("reason_text", "bank_name", "mode_name", "device")
RETRY_DIMENSIONS = ("mode", "bank", "wait")
# Lower bound of each wait band, in seconds.
WAIT_BANDS = (0, 60, 300, 900)
NO_REASON = "(not stated)"
# Prior strength: failures needed to move a factor halfway from 1 to its observed value.
_PRIOR = 20


def count_retry_outcomes(star: Star) -> DataFrame:
    """Count total and failed retries by preceding failure type and retry mode, bank and wait."""
    attempts = link_retries(
        star.txns, keep=["bank_id", "mode_id", "device_id", "reason_id"]
    ).rows
    wait_seconds = seconds_between("previous.txn_time", "txn_time")
    wait_band = coalesce(
        *(when(wait_seconds >= bound, bound) for bound in reversed(WAIT_BANDS))
    )
    counts = (
        attempts.where("retry")
        .groupBy(
            "previous.reason_id",
            "previous.bank_id",
            "previous.mode_id",
            "previous.device_id",
            col("bank_id").alias("retry_bank_id"),
            col("mode_id").alias("retry_mode_id"),
            wait_band.cast("string").alias("wait"),
        )
        .agg(count("*").alias("total"), count_if("failed").alias("failed"))
    )
    return (
        with_labels(with_labels(counts, star, ROUTE_LOOKUPS), star, [REASONS], "left")
        .join(star.banks.toDF("retry_bank_id", "bank"), "retry_bank_id")
        .join(star.modes.toDF("retry_mode_id", "mode"), "retry_mode_id")
        .fillna({"reason_text": NO_REASON})
        .select(*FAILURE_KEYS, *RETRY_DIMENSIONS, "total", "failed")
    )


def learn_fallback_routes(star: Star) -> DataFrame:
    """Recommend a mode, bank and wait per reason, bank, mode and device of a retried failure.

    ``observed_success`` is the historical success rate of these retries, and ``expected_success``
    is the predicted rate if users follow the recommendation. Many users have only one bank, so
    ``same_bank_mode`` and ``same_bank_success`` give the best option without switching banks.
    """
    outcomes = checkpoint(count_retry_outcomes(star))
    base_rate, compute_relative_risk = _fit_risk_factors(outcomes)
    observed_options = outcomes.agg(
        collect_set(array("bank", "mode")), collect_set("wait")
    ).first()
    routes = from_json(lit(json.dumps(observed_options[0])), "array<array<string>>")
    same_bank_routes = F.filter(routes, lambda route: route[0] == col("bank_name"))

    def select_lowest_risk(
        options: Column, terms_fn: Callable[[Column], Column]
    ) -> Column:
        def score_option(option: Column) -> Column:
            return struct(
                compute_relative_risk(terms_fn(option)).alias("risk"),
                option.alias("option"),
            )

        return array_min(transform(options, score_option))

    def predict_success(route: str) -> Column:
        return 1 - least(base_rate * expr(f"{route}.risk * wait.risk"), lit(1.0))

    recommendations = {
        "route": select_lowest_risk(routes, _route_terms),
        "own": select_lowest_risk(
            array_append(same_bank_routes, array("bank_name", "mode_name")),
            _route_terms,
        ),
        "wait": select_lowest_risk(
            lit(observed_options[1]).cast("array<string>"), _wait_terms
        ),
    }
    return (
        aggregate_payments(outcomes, *FAILURE_KEYS)
        .withColumns(recommendations)
        .select(
            *FAILURE_KEYS,
            col("route.option")[1].alias("offer_mode"),
            col("route.option")[0].alias("offer_bank"),
            col("wait.option").cast("int").alias("wait_seconds"),
            col("total").alias("retries"),
            expr("1 - failed / total AS observed_success"),
            predict_success("route").alias("expected_success"),
            col("own.option")[1].alias("same_bank_mode"),
            predict_success("own").alias("same_bank_success"),
        )
    )


def _route_terms(route: Column) -> Column:
    """Build the model terms for a (bank, mode) pair, given the row's failure type."""
    bank = route[0]
    mode = route[1]
    reason = col("reason_text")
    device = col("device")
    return array(
        build_term("bank", bank),
        build_term("mode", mode),
        build_term("route", bank, mode),
        build_term("device", device),
        build_term("mode on", device, mode),
        build_term("same bank after", reason, bank == col("bank_name")),
        build_term("same mode after", reason, mode == col("mode_name")),
    )


def _wait_terms(wait: Column) -> Column:
    return array(
        build_term("wait", wait), build_term("wait after", col("reason_text"), wait)
    )


def _fit_risk_factors(outcomes: DataFrame) -> tuple[float, Callable[[Column], Column]]:
    """Return the fitted base rate and a function mapping terms to the product of their factors."""
    observed_terms = concat(
        _route_terms(array("bank", "mode")), _wait_terms(col("wait"))
    )
    training_set = outcomes.withColumn(TERMS_COLUMN, observed_terms)
    base_rate, factors = 0.0, {}
    if total_failed := aggregate_payments(outcomes).first().failed:
        base_rate, factors = fit_factors(
            training_set,
            build_vocabulary(training_set),
            _PRIOR / total_failed,
            tolerance=1e-3,
        )
    factor_map = from_json(lit(json.dumps(factors)), "map<string, double>")

    def compute_relative_risk(terms: Column) -> Column:
        known_factors = array_compact(
            transform(terms, lambda term: try_element_at(factor_map, term))
        )
        return aggregate(
            known_factors, lit(1.0), lambda product, factor: product * factor
        )

    return base_rate, compute_relative_risk
