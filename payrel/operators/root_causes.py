"""Root cause analysis: high-failure segments and the revenue recoverable by fixing them.

Each job scans the payments once and does all ranking on the resulting aggregate, whose size is
bounded by the cardinality of the lookup tables and time buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    desc,
    expr,
    grouping_id,
    min_by,
    row_number,
    sqrt,
    struct,
    when,
)

from payrel.functions.clock import bucket
from payrel.functions.labels import hour_label
from payrel.functions.measures import is_failed, percent, ratio, as_decimal
from payrel.operators.analysis import MIN_TXNS, RATE_COLUMN, TOP_N
from payrel.operators.tallies import (
    failure_rate,
    build_measures,
    aggregate_by_each,
    aggregate_star,
    with_labels,
)
from payrel.profile import DEFAULT, Pocket, matches
from payrel.schema import ROUTE_LOOKUPS
from payrel.star import Star
from payrel.workspace import checkpoint, literal_rows

SEGMENT_KEYS = ("bank_name", "mode_name", "device_type", "hour_block")
CUBE_KEYS = ("bank_name", "mode_name", "device_type", "hour", "month")
OVERNIGHT_HOURS = (0, 1, 2)

_ROOT_CAUSE_SCHEMA = (
    "round_no int, bank_name string, mode_name string, device_type string, hour_block int,"
    " total_txns bigint, failed_txns bigint, revenue_lost decimal(22,2), score double"
)


def route_labels() -> dict[str, Column]:
    """Return the label column for each route dimension."""
    return {
        "bank": col("bank_name"),
        "mode": col("mode_name"),
        "device": col("device"),
        "hour": hour_label(),
    }


def findings_summary(star: Star) -> DataFrame:
    """Return each dimension's worst and best group, rate ratio and worst group's share of loss."""
    routes = aggregate_star(star, "bank_id", "mode_id", "device_id", "hour")
    labelled = with_labels(routes, star, ROUTE_LOOKUPS, "left")
    groups = aggregate_by_each(labelled, route_labels(), ("dimension", "label")).where(
        "label IS NOT NULL"
    )
    group_metrics = struct("label", "rate", "revenue_lost")
    return (
        groups.withColumn("rate", failure_rate())
        .groupBy("dimension")
        .agg(
            min_by(group_metrics, struct(-col("rate"), "label")).alias("worst"),
            min_by(group_metrics, struct("rate", "label")).alias("best"),
            *build_measures(groups),
        )
        .select(
            "dimension",
            col("worst.label").alias("worst_label"),
            col("worst.rate").alias("worst_rate"),
            col("best.label").alias("best_label"),
            col("best.rate").alias("best_rate"),
            failure_rate("overall_rate"),
            ratio("worst.rate", "best.rate").alias("times_best"),
            col("worst.revenue_lost").alias("worst_lost"),
            ratio("worst.revenue_lost", "revenue_lost").alias("lost_share"),
        )
    )


def failure_cube(star: Star, keys: Sequence[str] = CUBE_KEYS) -> DataFrame:
    """Compute counts, failure rate and loss over a cube of ``keys``; a null key marks a rollup."""
    aggregates = aggregate_star(star, *keys, matching=ROUTE_LOOKUPS)
    cube = aggregates.cube(*keys).agg(*build_measures(aggregates))
    return cube.select(*keys, "total", "failed", failure_rate(), "revenue_lost")


def find_worst_segments(
    star: Star, min_txns: int = MIN_TXNS, top_n: int = TOP_N
) -> DataFrame:
    """Return the top segments by failure rate at each depth (one to four ``SEGMENT_KEYS``)."""
    rank_window = Window.partitionBy("depth").orderBy(
        desc(RATE_COLUMN), *map(asc_nulls_last, SEGMENT_KEYS)
    )
    rest_rate = percent("all_failed - failed", "all_total - total")
    return (
        _build_candidate_segments(aggregate_star(star, *SEGMENT_KEYS), min_txns)
        .withColumn(RATE_COLUMN, failure_rate())
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select(
            "depth",
            "position",
            *SEGMENT_KEYS,
            col("total").alias("total_txns"),
            RATE_COLUMN,
            "revenue_lost",
            rest_rate.alias("rest_rate_pct"),
        )
        .orderBy("depth", "position")
    )


def isolate_root_causes(
    star: Star, max_causes: int = 5, min_txns: int = MIN_TXNS
) -> DataFrame:
    """Find root causes greedily: select the top-scoring segment, exclude it and repeat.

    A segment's score is its excess failures over those expected at the remaining payments' rate,
    divided by the square root of its size. The search stops early if no score is positive.
    """
    aggregates = checkpoint(aggregate_star(star, *SEGMENT_KEYS).drop("total_amount"))
    excess = as_decimal("failed") * as_decimal("all_total") - as_decimal(
        "total"
    ) * as_decimal("all_failed")
    score = excess.cast("double") / (col("all_total") * sqrt("total"))
    causes = []
    while len(causes) < max_causes:
        cause = (
            _build_candidate_segments(aggregates, min_txns)
            .withColumn("score", score)
            .where("score > 0")
            .orderBy(desc("score"), "depth", *map(asc_nulls_last, SEGMENT_KEYS))
            .select(*SEGMENT_KEYS, "total", "failed", "revenue_lost", "score")
            .first()
        )
        if cause is None:
            break
        causes.append((len(causes) + 1, *cause))
        segment_filter = {
            key: [cause[key]] for key in SEGMENT_KEYS if cause[key] is not None
        }
        aggregates = aggregates.where(~matches(segment_filter))
    return literal_rows(aggregates.sparkSession, causes, _ROOT_CAUSE_SCHEMA)


def compare_segment_reasons(star: Star, segment: Pocket = DEFAULT.pocket) -> DataFrame:
    """Return each reason's share of failures inside and outside a segment, and the lift."""
    failures = star.replacing(txns=star.txns.where(is_failed()))
    in_segment = matches(segment.where)
    segment_col = "pocket_failures"
    rest_col = "rest_failures"
    segment_total = f"sum({segment_col}) OVER ()"
    rest_total = f"sum({rest_col}) OVER ()"
    segment_share = ratio(segment_col, expr(segment_total))
    rest_share = ratio(rest_col, expr(rest_total))
    return (
        aggregate_star(failures, *segment.where, "reason_text")
        .groupBy("reason_text")
        .agg(
            F.sum(when(in_segment, col("total")).otherwise(0)).alias(segment_col),
            F.sum(when(in_segment, 0).otherwise(col("total"))).alias(rest_col),
        )
        .withColumns(
            {
                "pocket_pct": percent(segment_col, segment_total),
                "rest_pct": percent(rest_col, rest_total),
                "lift": ratio(segment_share, rest_share),
            }
        )
    )


def fallback_savings(star: Star, hours: Sequence[int] = OVERNIGHT_HOURS) -> DataFrame:
    """Estimate revenue recoverable per bank and mode by retrying failures once at other banks."""
    filtered_star = star.replacing(
        txns=star.txns.where(bucket("hour").isin(list(hours)))
    )
    mode_window = Window.partitionBy("mode_name")
    peer_total = F.sum("total").over(mode_window) - col("total")
    peer_failed = F.sum("failed").over(mode_window) - col("failed")
    return (
        aggregate_star(filtered_star, "bank_name", "mode_name")
        .withColumn("peer_success", ratio(peer_total - peer_failed, peer_total))
        .where("failed > 0")
        .selectExpr(
            "bank_name",
            "mode_name",
            "total AS total_txns",
            "failed AS failed_txns",
            "revenue_lost",
            "peer_success",
            "CAST(revenue_lost AS DOUBLE) * peer_success AS recoverable",
        )
    )


def _build_candidate_segments(aggregates: DataFrame, min_txns: int) -> DataFrame:
    """Return segments with more than ``min_txns`` payments, with ``depth`` and grand totals."""
    segments = aggregates.cube(*SEGMENT_KEYS).agg(
        grouping_id().alias("open_keys"), *build_measures(aggregates)
    )
    # Each grouping set covers every payment exactly once.
    grouping_set_window = Window.partitionBy("open_keys")
    return segments.withColumns(
        {
            "depth": len(SEGMENT_KEYS) - bit_count("open_keys"),
            "all_total": F.sum("total").over(grouping_set_window),
            "all_failed": F.sum("failed").over(grouping_set_window),
        }
    ).where((col("depth") > 0) & (col("total") > min_txns))
