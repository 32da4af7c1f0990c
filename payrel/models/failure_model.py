"""A trained failure model that replaces the fixed risk rules.

A payment's risk is a base rate multiplied by jointly fitted factors for its route, hour and size,
and by one factor each for its merchant and user. Values unseen in training get a factor of 1.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    unix_date,
)

from payrel.functions.clock import bucket
from payrel.functions.measures import is_failed
from payrel.models.terms import fit_factors, build_terms, build_vocabulary
from payrel.operators.joins import SaltedJoin
from payrel.operators.tallies import aggregate_payments
from payrel.sources.store import Version, open_store
from payrel.workspace import checkpoint, run_concurrently, stage_to_parquet

MAX_RISK = 0.95
# Half-life of the exponential decay that weights each month's payments by age.
HALF_LIFE_DAYS = 60
_MAX_HALF_LIVES = 20
# Prior strengths: failures needed to move a factor halfway from 1 to its observed value.
_ROUTE_PRIOR = 20
_PARTY_PRIORS = {"merchant_id": 15, "user_id": 8}

# SQL expressions that derive each factor's integer level from the wide payment view.
_FACTOR_EXPRESSIONS = {
    "bank": "bank_id",
    "mode": "mode_id",
    "device": "device_id",
    "hour": "hour",
    "size": "floor(log2(greatest(amount, 1)) / 2)",
    "bank and device at night": "IF(hour < 3, xxhash64(bank_id, device_type), 0)",
}


def train_failure_model(payments: DataFrame, target: str) -> Version:
    """Train the failure model on a payment view and publish it to ``target``."""
    draft = open_store(payments.sparkSession, target).draft()
    draft.notes |= _fit_route_factors(payments)
    by_party = payments.withColumn("risk", _route_risk(draft)).groupingSets(
        [[key] for key in _PARTY_PRIORS], *_PARTY_PRIORS
    )
    aggregates = count_if(is_failed()).alias("failed"), F.sum("risk").alias("expected")
    party_totals = stage_to_parquet(by_party.agg(*aggregates))

    def fit_party_factors(key: str) -> None:
        prior = _PARTY_PRIORS[key]
        factor_expr = f"(failed + {prior}) / (expected + {prior}) AS {key}_factor"
        draft.replace(
            f"{key}_factors",
            party_totals.dropna(subset=key).selectExpr(key, factor_expr),
        )

    run_concurrently(payments.sparkSession, fit_party_factors, _PARTY_PRIORS)
    return draft.publish()


def predict_failure(payments: DataFrame, model: Version) -> DataFrame:
    """Add the failure probability ``p_fail`` to a payment view using a published model."""
    risk, scored = _route_risk(model), payments
    for key in _PARTY_PRIORS:
        scored = SaltedJoin(payments, [key]).attach(
            model.read(f"{key}_factors"), onto=scored
        )
        risk = risk * coalesce(f"{key}_factor", lit(1.0))
    return scored.select(*payments.columns, least(risk, lit(MAX_RISK)).alias("p_fail"))


def _fit_route_factors(payments: DataFrame) -> dict[str, object]:
    level_cols = [
        expr(expression).alias(name) for name, expression in _FACTOR_EXPRESSIONS.items()
    ]
    monthly_counts = checkpoint(
        aggregate_payments(payments, *level_cols, bucket("month")).drop(
            "revenue_lost", "total_amount"
        )
    )
    # Use a percentile and cap the age so that a few mistyped years cannot dominate the weights.
    latest_month, total_failed = monthly_counts.selectExpr(
        "percentile(unix_date(month), 0.99, total)", "sum(failed)"
    ).first()
    if not total_failed:
        return {"base": 0.0, "factors": {}}

    half_lives = (latest_month - unix_date("month")) / HALF_LIFE_DAYS
    weight = F.pow(0.5, least(greatest(half_lives, lit(0)), lit(_MAX_HALF_LIVES)))
    weighted_counts = (
        monthly_counts.groupBy(*_FACTOR_EXPRESSIONS)
        .agg(
            *(
                F.sum(weight * col(count_col)).alias(count_col)
                for count_col in ("total", "failed")
            )
        )
        .select(
            build_terms({name: col(name) for name in _FACTOR_EXPRESSIONS}),
            "total",
            "failed",
        )
    )
    base_rate, term_factors = fit_factors(
        weighted_counts,
        build_vocabulary(weighted_counts),
        _ROUTE_PRIOR / total_failed,
        tolerance=1e-2,
    )
    factors = defaultdict(dict)
    for term, factor in term_factors.items():
        name, level = term.split("=")
        factors[name][level] = factor
    return {"base": base_rate, "factors": factors}


def _route_risk(model: Version) -> Column:
    factor_exprs = [f"{model.notes['base']}D"]
    for name, factors in model.notes["factors"].items():
        entries = ", ".join(f"{level}L, {factor}D" for level, factor in factors.items())
        level_expr = f"CAST({_FACTOR_EXPRESSIONS[name]} AS BIGINT)"
        factor_exprs.append(
            f"coalesce(try_element_at(map({entries}), {level_expr}), 1D)"
        )
    return expr(" * ".join(factor_exprs))
