"""Render the report's main findings as sentences, keeping the write-up in sync with its metrics."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, zeroifnull

from payrel.functions.labels import count_label, percent_label, rupee_label
from payrel.operators import analysis
from payrel.operators.analysis import MIN_TXNS, RATE_COLUMN
from payrel.operators.recommendations import build_recommendations
from payrel.operators.root_causes import findings_summary
from payrel.operators.tallies import failure_rate, aggregate_star
from payrel.plans.report import preaggregate_star
from payrel.profile import DEFAULT, Pocket
from payrel.star import Star


def build_write_up(
    star: Star, segment: Pocket = DEFAULT.pocket, min_txns: int = MIN_TXNS
) -> DataFrame:
    """Return one row per ``finding`` with its ``topic``, in report order, recommendations last."""
    star = preaggregate_star(star)
    findings_by_topic = {
        "headline": _format_finding(
            aggregate_star(star).where("total > 0"),
            "%s of %s payments failed (%s%%), worth %s.",
            count_label("failed"),
            count_label("total"),
            failure_rate(),
            rupee_label("revenue_lost"),
        ),
        "extremes": _format_finding(
            findings_summary(star),
            "The worst %s is %s at %s%%, with %s of the failed value; the best is %s at %s%%.",
            "dimension",
            "worst_label",
            "worst_rate",
            coalesce(percent_label(100 * col("lost_share")), lit("none")),
            "best_label",
            "best_rate",
        ),
        "worst route": _format_finding(
            analysis.worst_bank_mode(star, min_txns, top=1),
            "The worst pair of bank and mode is %s with %s, at %s%%.",
            "bank_name",
            "mode_name",
            RATE_COLUMN,
        ),
        "pocket": _format_finding(
            analysis.segment_vs_rest(star, segment),
            "%s: %s%% of %s payments failed, worth %s.",
            "segment",
            RATE_COLUMN,
            count_label("total_txns"),
            rupee_label(zeroifnull("revenue_lost")),
        ),
        "reason": _format_finding(
            analysis.reason_share(star).limit(1),
            "The commonest reason is '%s', with %s%% of the failures that state one.",
            "reason_text",
            "pct_of_failures",
        ),
        "recommendation": _format_finding(
            build_recommendations(star, min_txns=min_txns), "%s", "advice"
        ),
    }
    dfs = (
        findings.selectExpr(f"{index} AS place", f"'{topic}' AS topic", "finding")
        for index, (topic, findings) in enumerate(findings_by_topic.items())
    )
    return reduce(DataFrame.union, dfs).orderBy("place", "finding").drop("place")


def _format_finding(df: DataFrame, template: str, *columns: Column | str) -> DataFrame:
    return df.select(format_string(template, *columns).alias("finding"))
