"""Prioritize routes for a fallback gateway by greedy maximum coverage of failed payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    arrays_overlap,
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    lit,
)

from payrel.functions.measures import is_failed, percent, sum_subtotals
from payrel.operators.joins import shortlist
from payrel.operators.tallies import aggregate_payments
from payrel.workspace import collect_small, literal_rows, stage_to_parquet

ROUNDS = 10

_ROUTE_KEYS = ["bank_id", "mode_id"]


def plan_fallback_gateway(
    txns: DataFrame, saved_routes: DataFrame, max_rounds: int = ROUNDS
) -> DataFrame:
    """Select, in each round, the route that covers the most failures not yet covered.

    An eligible route is a bank-mode pair whose failure rate is at most the overall rate. It covers
    a failure at another bank if the user has saved the route. Ties are broken by the smaller ids,
    and selection stops early when no route adds coverage.
    """
    route_counts = sorted(
        collect_small(
            aggregate_payments(txns, *_ROUTE_KEYS)[[*_ROUTE_KEYS, "total", "failed"]],
            "routes",
        )
    )
    total = sum(row.total for row in route_counts)
    failed = sum(row.failed for row in route_counts)
    eligible = [
        row[:2] for row in route_counts if row.failed * total <= failed * row.total
    ]
    indexed_routes = ((route_id, *route) for route_id, route in enumerate(eligible))
    routes = broadcast(
        literal_rows(
            txns.sparkSession,
            indexed_routes,
            "route int, bank_id bigint, mode_id bigint",
        )
    )
    coverable = stage_to_parquet(
        _coverable_failures(txns, saved_routes.join(routes, _ROUTE_KEYS))
    )
    selected = _as_array(_greedy_max_coverage(coverable, max_rounds))

    first_covering_route = get(array_intersect(selected, "routes"), 0).alias("route")
    return (
        coverable.groupBy(first_covering_route)
        .agg(
            F.sum("failed").alias("failures"),
            count_distinct("user_id").alias("users_reached"),
            sum_subtotals("revenue_lost").alias("revenue_lost"),
        )
        .join(routes, "route")
        .withColumn("round_no", array_position(selected, col("route")).cast("int"))
        .withColumn(
            "covered_pct",
            percent("sum(failures) OVER (ORDER BY round_no)", f"{failed}L"),
        )
        .select(
            "round_no",
            *_ROUTE_KEYS,
            "failures",
            "users_reached",
            "revenue_lost",
            "covered_pct",
        )
        .orderBy("round_no")
    )


def _coverable_failures(txns: DataFrame, saved_routes: DataFrame) -> DataFrame:
    """Aggregate failures by user and bank, with the ``routes`` that cover them.

    Both sides are aggregated before the join to avoid skew: each user has at most one row per bank.
    """
    user_routes = saved_routes.groupBy("user_id").agg(
        expr("collect_set(struct(route, bank_id)) AS options")
    )
    routes_sql = "sort_array(filter(options, option -> option.bank_id <> bank_id).route) AS routes"
    failures = aggregate_payments(txns.where(is_failed()), "user_id", "bank_id")
    return failures.join(user_routes, "user_id").selectExpr(
        "user_id", "failed", "revenue_lost", routes_sql
    )


def _greedy_max_coverage(coverable: DataFrame, max_rounds: int) -> list[int]:
    """Select routes greedily. Each round scans only the failure counts per distinct route set."""
    route_sets = shortlist(
        coverable.groupBy("routes").agg(F.sum("failed").alias("failed"))
    )
    selected: list[int] = []
    while len(selected) < max_rounds:
        uncovered = route_sets.where(~arrays_overlap("routes", _as_array(selected)))
        gains = (
            uncovered.withColumn("route", explode("routes"))
            .groupBy("route")
            .sum("failed")
        )
        best = gains.orderBy(desc("sum(failed)"), "route").first()
        if best is None:
            break
        selected.append(best.route)
    return selected


def _as_array(route_ids: list[int]) -> Column:
    return lit(route_ids).cast("array<int>")
