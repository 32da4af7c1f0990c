"""Recommended actions to reduce payment failures, and the measured effect of OS upgrades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    format_string,
    inline,
    lag,
    lit,
    struct,
    when,
)

from payrel.functions.labels import count_label, rupee_label
from payrel.functions.measures import is_failed, percent, as_decimal
from payrel.operators.analysis import MIN_TXNS, RATE_COLUMN
from payrel.operators.dashboard import enrich_transactions
from payrel.operators.joins import broadcast_if_small, shortlist
from payrel.operators.tallies import (
    failure_rate,
    build_measures,
    aggregate_payments,
    aggregate_star,
)
from payrel.profile import DEFAULT, Build, Condition, matches
from payrel.star import Star
from payrel.workspace import checkpoint

NIGHT_HOURS = (0, 1, 2)

_EVERYTHING = "everything"
_ADVICE_TEMPLATES = {
    "incident": "Escalate the overnight failures of %s",
    "fallback": "Add an overnight fallback route for %s",
    "upgrade": "Prompt the users of version %s to update",
}


def build_recommendations(
    star: Star,
    device_type: str = DEFAULT.old_build.device_type,
    min_txns: int = MIN_TXNS,
) -> DataFrame:
    """Return up to three actions, each with its ``target``, payment metrics and advice text.

    The actions cover overnight payments for the bank and for the bank/mode pair with the highest
    failure rates, and payments on the ``device_type`` OS version with the highest failure rate.
    Actions that match no payments are omitted.
    """
    action_structs = [
        when(
            matches(condition),
            struct(lit(action).alias("action"), lit(name).alias("target")),
        )
        for action, (name, condition) in _find_action_targets(
            star, device_type, min_txns
        ).items()
    ]
    failed = col("is_failed")
    is_overall = col("action") == _EVERYTHING
    payments = enrich_transactions(star).select("*", inline(array(*action_structs)))
    aggregates = checkpoint(
        aggregate_payments(
            payments.where("action IS NOT NULL"),
            "action",
            "target",
            when(failed & ~is_overall, col("user_id")).alias("user_hit"),
            when(failed, col("reason_text")).alias("reason"),
        )
    )

    def get_overall_metric(metric: str) -> Column:
        return F.max(when(is_overall, col(metric))).over(Window.partitionBy())

    return (
        aggregates.groupBy("action", "target")
        .agg(*build_measures(aggregates), count_distinct("user_hit").alias("users_hit"))
        .withColumn(RATE_COLUMN, failure_rate())
        .withColumns(
            {
                "all_txns": get_overall_metric("total"),
                "overall_rate": get_overall_metric(RATE_COLUMN),
            }
        )
        .where(~is_overall)
        .join(_find_overrepresented_reasons(aggregates), "action", "left")
        .select(
            "action",
            "target",
            col("total").alias("total_txns"),
            RATE_COLUMN,
            (col(RATE_COLUMN) - col("overall_rate"))
            .cast("decimal(5,2)")
            .alias("points_above"),
            percent("total", "all_txns").alias("volume_pct"),
            "users_hit",
            "revenue_lost",
            "inflated_reason",
        )
        .withColumn("advice", _format_advice())
        .orderBy(desc("revenue_lost"), "action")
    )


def upgrade_effect(star: Star, old_build: Build = DEFAULT.old_build) -> DataFrame:
    """Compare month-over-month failure rate changes for users who left or stayed on the old build.

    A user's build for a month is the one with most of their payments on that device type.
    ``effect_pts`` is the difference-in-differences between the two cohorts.
    """
    devices = star.devices.where(col("device_type") == old_build.device_type).dropna()
    build_totals = aggregate_payments(
        star.txns.join(broadcast_if_small(devices), "device_id"),
        "user_id",
        "month",
        "os_version",
    )
    primary_build = F.min(struct(-col("total"), "os_version"))["os_version"].alias(
        "build"
    )
    previous_month = lag(struct("month", "build", "total", "failed"))
    was_on_old_build = col("before.build") == old_build.os_version
    control_change = expr("max(IF(moved, NULL, change_pts)) OVER (PARTITION BY month)")
    return (
        build_totals.groupBy("user_id", "month")
        .agg(*build_measures(build_totals), primary_build)
        .withColumn(
            "before",
            previous_month.over(Window.partitionBy("user_id").orderBy("month")),
        )
        .where(was_on_old_build & (add_months("before.month", 1) == col("month")))
        .groupBy("month", (col("build") != old_build.os_version).alias("moved"))
        .agg(
            count("*").alias("users"),
            F.sum("before.total").alias("before_txns"),
            F.sum("total").alias("after_txns"),
            percent("sum(before.failed)", "sum(before.total)").alias("before_rate"),
            percent("sum(failed)", "sum(total)").alias("after_rate"),
        )
        .withColumn("change_pts", expr("after_rate - before_rate").cast("decimal(5,2)"))
        .withColumn(
            "effect_pts",
            when(col("moved"), col("change_pts") - control_change).cast("decimal(5,2)"),
        )
        .orderBy("month", "moved")
    )


def saved_route_offers(
    txns: DataFrame, saved_routes: DataFrame, min_txns: int = MIN_TXNS
) -> DataFrame:
    """Return the most reliable alternative saved route for each user whose latest payment failed.

    Routes with more than ``min_txns`` payments are ranked by failure rate, with ties broken by ID.
    Users are omitted if no eligible route has a lower failure rate than the one that failed.
    """
    route_keys = ["bank_id", "mode_id"]
    rates = shortlist(
        aggregate_payments(txns, *route_keys).select(
            *route_keys, "total", failure_rate("rate")
        )
    )
    rates = broadcast_if_small(rates)
    latest_txn = F.max(
        struct("txn_time", "txn_id", *route_keys, is_failed().alias("failed"))
    )
    latest_failures = (
        txns.groupBy("user_id").agg(latest_txn.alias("latest")).where("latest.failed")
    )
    eligible_routes = saved_routes.join(
        rates.where(col("total") > min_txns), route_keys
    )
    best_routes = eligible_routes.groupBy("user_id").agg(
        F.min(struct("rate", *route_keys)).alias("offer")
    )
    return (
        latest_failures.select("user_id", "latest.*")
        .join(rates, route_keys)
        .join(best_routes, "user_id")
        .where("offer.rate < rate")
        .selectExpr(
            "user_id",
            "txn_id",
            f"rate AS {RATE_COLUMN}",
            *(f"offer.{key} AS offer_{key}" for key in route_keys),
            f"offer.rate AS offer_{RATE_COLUMN}",
        )
    )


def _find_action_targets(
    star: Star, device_type: str, min_txns: int
) -> dict[str, tuple[str, Condition]]:
    """Map each action that has a target to the target's name and payment filter."""
    routes = checkpoint(
        aggregate_star(star, "bank_name", "mode_name", "device_type", "os_version")
    )
    night_filter = {"hour": NIGHT_HOURS}
    device_filter = {"device_type": [device_type]}
    targets = {_EVERYTHING: ("", {})}
    for action, ranking_filter, keys, scope_filter in (
        ("incident", {}, ["bank_name"], night_filter),
        ("fallback", {}, ["bank_name", "mode_name"], night_filter),
        ("upgrade", device_filter, ["os_version"], device_filter),
    ):
        groups = aggregate_payments(
            routes.coalesce(1).where(matches(ranking_filter)).dropna(subset=keys), *keys
        )
        candidates = groups.where(col("total") > min_txns).withColumn(
            RATE_COLUMN, failure_rate()
        )
        if worst := candidates.orderBy(desc(RATE_COLUMN), *keys).select(*keys).first():
            target_filter = {key: [worst[key]] for key in keys}
            targets[action] = " / ".join(worst), target_filter | scope_filter
    return targets


def _find_overrepresented_reasons(aggregates: DataFrame) -> DataFrame:
    """Return, per action, the reason whose share of failures most exceeds its overall share."""
    counts = aggregate_payments(
        aggregates.where("reason IS NOT NULL"), "action", "reason"
    )
    overall_sum = F.sum(when(col("action") == _EVERYTHING, col("total")))
    reason_total = overall_sum.over(Window.partitionBy("reason"))
    grand_total = overall_sum.over(Window.partitionBy())
    action_total = F.sum("total").over(Window.partitionBy("action"))
    return (
        counts.withColumn(
            "gap",
            as_decimal("total") * as_decimal(grand_total)
            - as_decimal(reason_total) * as_decimal(action_total),
        )
        .where("gap > 0")
        .groupBy("action")
        .agg(F.min(struct(-col("gap"), "reason"))["reason"].alias("inflated_reason"))
    )


def _format_advice() -> Column:
    action_text = coalesce(
        *(
            when(col("action") == action, format_string(template, "target"))
            for action, template in _ADVICE_TEMPLATES.items()
        )
    )
    metrics_text = format_string(
        ": %s%% of these %s payments failed, %s points above the overall rate, which hit %s users"
        " and lost %s",
        RATE_COLUMN,
        count_label("total_txns"),
        "points_above",
        count_label("users_hit"),
        rupee_label("revenue_lost"),
    )
    reason_text = concat(lit("; look first at '"), "inflated_reason", lit("'"))
    return concat_ws("", action_text, metrics_text, reason_text, lit("."))
