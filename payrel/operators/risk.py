"""Rule-based failure risk scoring and calibration against observed outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, least, lit, when

from payrel.functions.measures import ratio
from payrel.operators.tallies import build_measures
from payrel.profile import DEFAULT, RiskRules, matches


def failure_risk(rules: RiskRules = DEFAULT.risk) -> Column:
    """Compute a payment's failure probability from the labels and time buckets in the rules."""
    risk = lit(rules.base)
    for factor_rules in rules.factors.values():
        multipliers = [when(matches(rule.where), rule.factor) for rule in factor_rules]
        risk = risk * coalesce(*multipliers, lit(1.0))
    return least(risk, lit(rules.cap))


def score_failure_risk(
    enriched_txns: DataFrame, rules: RiskRules = DEFAULT.risk
) -> DataFrame:
    """Add ``p_fail`` to the denormalized payment view. The score does not use payment status."""
    return enriched_txns.withColumn("p_fail", failure_risk(rules))


def risk_calibration(
    enriched_txns: DataFrame, rules: RiskRules = DEFAULT.risk
) -> DataFrame:
    """Compare observed and expected failures and revenue lost per bank and month."""
    return (
        score_failure_risk(enriched_txns, rules)
        .groupBy("bank_name", "month")
        .agg(
            *build_measures(enriched_txns),
            expr("sum(p_fail) AS expected_failed"),
            expr("sum(p_fail * CAST(amount AS DOUBLE)) AS expected_lost"),
        )
        .select(
            "bank_name",
            "month",
            col("total").alias("total_txns"),
            col("failed").alias("failed_txns"),
            "expected_failed",
            ratio("failed", "expected_failed").alias("observed_ratio"),
            "revenue_lost",
            "expected_lost",
        )
    )
