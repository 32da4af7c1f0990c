"""Separate confounded effects into one multiplicative factor per bank, mode, device and hour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, lit, size

from payrel.models.terms import TERMS_COLUMN, fit_factors, build_terms
from payrel.operators.root_causes import route_labels
from payrel.operators.tallies import (
    aggregate_payments,
    aggregate_by_each,
    aggregate_star,
)
from payrel.star import Star
from payrel.workspace import checkpoint, collect_small, literal_rows

_FACTOR_SCHEMA = (
    "dimension string, label string, total bigint, failed bigint, factor double"
)
# L2 penalty, in units of failures. It resolves collinear labels and is otherwise negligible.
_TIE_BREAK = 1e-8


def fit_risk_factors(star: Star) -> DataFrame:
    """Fit risk factors so that each label's expected failures match its observed failures.

    A payment's fitted risk is the 'base' factor times those of its four labels. In each
    dimension the label with the most failures is the reference level, with factor 1. A label
    with no failures has factor 0.
    """
    labels = route_labels()
    routes = aggregate_star(star, "bank_name", "mode_name", "device", "hour")
    counts = checkpoint(routes.drop("revenue_lost", "total_amount"))
    marginals = collect_small(
        aggregate_by_each(counts, labels, ("dimension", "label")), "labels"
    )
    marginals.sort(key=lambda row: (row.dimension, -row.failed, row.label))
    total = sum(row.total for row in marginals) // len(labels)
    failed = sum(row.failed for row in marginals) // len(labels)

    failing_terms = {
        f"{row.dimension}={row.label}": row.dimension for row in marginals if row.failed
    }
    reference_terms = {
        dimension: term for term, dimension in reversed(failing_terms.items())
    }
    factors = dict.fromkeys(reference_terms.values(), 1.0)
    terms_to_fit = [term for term in failing_terms if term not in factors]

    base_rate = 0.0
    if failed:
        at_risk = counts.select(build_terms(labels), "total", "failed").where(
            size(array_except(TERMS_COLUMN, lit(list(failing_terms)))) == 0
        )
        if terms_to_fit:
            base_rate, fitted = fit_factors(
                at_risk, terms_to_fit, _TIE_BREAK / failed, tolerance=1e-6
            )
            factors |= fitted
        else:
            base_rate = failed / aggregate_payments(at_risk).first().total

    rows = [
        (*row, factors.get(f"{row.dimension}={row.label}", 0.0)) for row in marginals
    ]
    return literal_rows(
        counts.sparkSession,
        [("base", "all", total, failed, base_rate), *rows],
        _FACTOR_SCHEMA,
    )
