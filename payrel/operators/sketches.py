"""Approximate queries whose shuffle size and memory use do not grow with payment volume."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from payrel.functions.clock import bucket
from payrel.functions.draws import DEFAULT_SEED, SeededRandom
from payrel.functions.measures import is_failed
from payrel.operators.joins import broadcast_if_small, shortlist
from payrel.operators.tallies import aggregate_star, with_labels
from payrel.schema import BANKS, MODES
from payrel.star import Star

# 2^14 registers give HyperLogLog a standard error of about 0.8%.
HLL_PRECISION = 14
# Per-partition sketches merge into this many buckets per bank and month before the final merge.
_MERGE_BUCKETS = 128
# Expected number of sampled failures for a user or merchant exactly at the threshold.
_SAMPLED_FAILURES = 400


def approx_users_hit(star: Star) -> DataFrame:
    """Estimate distinct paying users and users with a failure, per bank and month.

    Rows with a null bank or month are rollups over all banks or months. They merge finer-grained
    sketches instead of rescanning the payments.
    """
    failed_user = when(is_failed(), col("user_id"))
    return (
        star.txns.select("bank_id", bucket("month"), "user_id", "status")
        .withColumn("lot", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("bank_id", "month", "lot")
        .agg(
            count("*").alias("total"),
            hll_sketch_agg("user_id", HLL_PRECISION).alias("payers"),
            hll_sketch_agg(failed_user, HLL_PRECISION).alias("hit"),
        )
        .join(broadcast_if_small(star.banks), "bank_id")
        .cube("bank_name", "month")
        .agg(
            F.sum("total").alias("total_txns"),
            hll_sketch_estimate(hll_union_agg("payers")).alias("paying_users"),
            hll_sketch_estimate(hll_union_agg("hit")).alias("users_hit"),
        )
    )


def approx_frequent_failers(txns: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: users and merchants with more than ``min_share`` of all failures each.

    Candidates must exceed half that share in a fixed-size sample, which limits them to about
    2 / ``min_share`` per entity type. Only candidates are counted in full, which avoids shuffling
    one row per user. The probability of missing a heavy hitter is below e^-50.
    """
    failures = txns.where(is_failed()).select("user_id", "merchant_id")
    failure_count = failures.count()
    threshold = min_share * failure_count
    fraction = _SAMPLED_FAILURES / max(threshold, _SAMPLED_FAILURES)
    entity_keys = ["kind", "id"]
    unpivot_expr = "stack(2, 'user', user_id, 'merchant', merchant_id) AS (kind, id)"
    candidates = (
        failures.sample(fraction, DEFAULT_SEED)
        .selectExpr(unpivot_expr)
        .groupBy(*entity_keys)
        .count()
        .where(col("count") > fraction * threshold / 2)
    )
    return (
        failures.selectExpr(unpivot_expr)
        .join(broadcast_if_small(shortlist(candidates)), entity_keys, "left_semi")
        .groupBy(*entity_keys)
        .agg(count("*").alias("failed_estimate"))
        .where(col("failed_estimate") > threshold)
        .withColumn("all_failed", lit(failure_count).cast("bigint"))
    )


def dashboard_sample(
    star: Star, per_group: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample, stratified by bank and mode, with sampling weights.

    Each group contributes the ``per_group`` payments with the smallest random values. Only rows
    below a threshold are shuffled; it is set so the probability of too few passing is below e^-50.
    """
    group_keys = ["bank_name", "mode_name"]
    group_sizes = shortlist(
        aggregate_star(star, *group_keys).select(*group_keys, "total")
    )
    oversample_size = per_group + 50 + math.sqrt(2500 + 100 * per_group)
    rank_window = Window.partitionBy(*group_keys).orderBy("draw", "txn_id")
    return (
        with_labels(star.txns, star, [BANKS, MODES])
        .join(broadcast_if_small(group_sizes), group_keys)
        .withColumn("draw", SeededRandom("txn_id", seed).uniform("sample"))
        .where(col("draw") * col("total") < oversample_size)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= per_group)
        .select(
            "txn_id",
            *group_keys,
            "amount",
            "txn_time",
            "status",
            (col("total") / least("total", lit(per_group))).alias("weight"),
        )
    )
