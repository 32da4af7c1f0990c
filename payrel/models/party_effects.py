"""Estimate user and merchant effects on payment success, each adjusted for the other.

This is ridge regression of success on one effect per user and one per merchant. User effects have
a closed form given the merchant effects, which leaves a linear system in the merchant effects
alone. The conjugate gradient method solves it in about ten passes over the user-merchant pairs;
alternating least squares takes several times as many. All vectors are DataFrames.

The pairs are hash-partitioned by user into blocks once. An iteration then shuffles no pairs or
users, only one value per merchant to and from each block that contains it.
"""

import math
from collections.abc import Callable, Iterable
from contextlib import closing
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from payrel.operators.joins import SaltedJoin, IterativeSaltedJoin, shortlist
from payrel.operators.tallies import aggregate_payments
from payrel.workspace import scratch_step, stage_to_parquet

SHRINKAGE = 20.0
TOLERANCE = 1e-9
BLOCK_PAIRS = 1_000_000
MAX_BLOCKED_USER_PAIRS = 100_000
_MAX_PASSES = 500


def estimate_user_merchant_effects(
    txns: DataFrame, shrinkage: float = SHRINKAGE, tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate each user's and merchant's success rate, adjusted for counterparty effects.

    ``shrinkage`` is the number of payments needed to move an estimate halfway from the overall
    mean to the observed rate. Every ``adjusted_success`` is within ``tolerance`` of the exact
    solution.
    """
    pairs = stage_to_parquet(
        aggregate_payments(txns, "user_id", "merchant_id").drop(
            "revenue_lost", "total_amount"
        )
    )
    global_mean = pairs.selectExpr("coalesce(1 - sum(failed) / sum(total), 0)").first()[
        0
    ]
    # Observed successes minus those expected at the overall success rate.
    pairs = pairs.withColumn(
        "surplus", col("total") * (1 - global_mean) - col("failed")
    )

    with closing(_MerchantSystem(pairs, shrinkage)) as system:
        merchants = _solve_conjugate_gradient(system, tolerance)
        users = stage_to_parquet(system.user_effects(merchants))

    def format_effects(
        kind: str, parties: DataFrame, count_col: str, effect_col: str
    ) -> DataFrame:
        return parties.select(
            lit(kind).alias("kind"),
            col(f"{kind}_id").alias("id"),
            col(count_col).alias("total_txns"),
            (global_mean + col(effect_col)).alias("adjusted_success"),
        )

    return format_effects("user", users, "user_payments", "user_effect").union(
        format_effects("merchant", merchants, "payments", "effect")
    )


class _MerchantSystem:
    """Matrix-free linear system for the merchant effects."""

    def __init__(self, pairs: DataFrame, shrinkage: float):
        self._shrinkage = shrinkage
        self._parts: list[_BlockedUsers | _SaltedUsers] = []
        needs_salting_sql = f"count(*) > least({MAX_BLOCKED_USER_PAIRS}, count(user_id, merchant_id)) AS unfit"
        users_to_salt = shortlist(
            pairs.groupBy("user_id").agg(expr(needs_salting_sql)).where("unfit")
        )
        if not users_to_salt.isEmpty():
            flagged = SaltedJoin(pairs, ["user_id"]).attach(users_to_salt)
            fits_block = expr("unfit IS NULL AND user_id IS NOT NULL")
            self._parts.append(
                _SaltedUsers(
                    stage_to_parquet(flagged.where(~fits_block).drop("unfit")),
                    shrinkage,
                )
            )
            pairs = flagged.where(fits_block).drop("unfit")
        self._parts.append(_BlockedUsers(pairs, shrinkage))

    def close(self) -> None:
        for part in self._parts:
            part.close()

    def equations(self) -> DataFrame:
        """Return each merchant's ``diagonal``, ``row_sum`` and right-hand side (``residual``)."""
        return (
            _union_all(part.weighted_pairs() for part in self._parts)
            .groupBy("merchant_id")
            .agg(
                F.sum("total").alias("payments"),
                array_sort(collect_set("block")).alias("blocks"),
                (
                    expr("sum(total - total * total / user_weight)") + self._shrinkage
                ).alias("diagonal"),
                (expr("1 + sum(total / user_weight)") * self._shrinkage).alias(
                    "row_sum"
                ),
                expr("sum(surplus - total * user_surplus / user_weight) AS residual"),
            )
        )

    def user_effects(self, merchants: DataFrame) -> DataFrame:
        """Return ``user_id, user_payments, user_effect``, given each merchant's ``effect``."""
        return _union_all(part.user_effects(merchants) for part in self._parts)

    def with_image(self, merchants: DataFrame) -> DataFrame:
        """Add ``hint_image``, the matrix-vector product with ``hint``, via per-user aggregates."""
        cross_terms = (
            _union_all(part.echoes(merchants) for part in self._parts)
            .groupBy("merchant_id")
            .agg(F.sum("echo").alias("echo"))
        )
        matvec = (col("payments") + self._shrinkage) * col("hint") - col("echo")
        joined = merchants.join(cross_terms.hint("merge"), "merchant_id")
        return joined.withColumn("hint_image", matvec).drop("echo")


class _BlockedUsers:
    """Pairs hash-partitioned by user into blocks and persisted to executor disk until ``close``."""

    def __init__(self, pairs: DataFrame, shrinkage: float):
        self._shrinkage = shrinkage
        parallelism = pairs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(pairs.count() / BLOCK_PAIRS), parallelism)
        block_id = pmod(xxhash64("user_id"), lit(num_blocks)).cast("int")
        # Use more partitions than blocks so that few blocks hash to the same task.
        partitioned = pairs.withColumn("block", block_id).repartition(
            4 * num_blocks, "block"
        )
        self._pairs = partitioned.sortWithinPartitions("block", "user_id").persist(
            StorageLevel.DISK_ONLY
        )
        # Materialize the cache; until then Spark does not use its partitioning and sort order.
        self._pairs.count()

    def close(self) -> None:
        self._pairs.unpersist()

    def weighted_pairs(self) -> DataFrame:
        user_window = Window.partitionBy("block", "user_id")
        return self._pairs.select(
            "*",
            (F.sum("total").over(user_window) + self._shrinkage).alias("user_weight"),
            F.sum("surplus").over(user_window).alias("user_surplus"),
        )

    def user_effects(self, merchants: DataFrame) -> DataFrame:
        shrinkage = self._shrinkage

        def compute_user_effects(pairs: pa.Table, effects: pa.Table) -> pa.Table:
            user_ids, user_idx, merchant_idx, total = _index_pairs(pairs, effects)
            residual = (
                pairs["surplus"].to_numpy()
                - total * effects["effect"].to_numpy()[merchant_idx]
            )
            txn_counts = np.bincount(user_idx, total).astype(np.int64)
            user_effect = np.bincount(user_idx, residual) / (txn_counts + shrinkage)
            return pa.table(
                {
                    "user_id": user_ids,
                    "user_payments": txn_counts,
                    "user_effect": user_effect,
                }
            )

        schema = f"{self._id('user_id')}, user_payments long, user_effect double"
        return self._by_block(
            self._pairs, merchants, "effect", compute_user_effects, schema
        )

    def echoes(self, merchants: DataFrame) -> DataFrame:
        shrinkage = self._shrinkage

        def compute_cross_terms(pairs: pa.Table, vector: pa.Table) -> pa.Table:
            _, user_idx, merchant_idx, total = _index_pairs(pairs, vector)
            weighted_sum = np.bincount(
                user_idx, total * vector["hint"].to_numpy()[merchant_idx]
            )
            user_effect = weighted_sum / (np.bincount(user_idx, total) + shrinkage)
            cross_terms = np.bincount(merchant_idx, total * user_effect[user_idx])
            return pa.table({"merchant_id": vector["merchant_id"], "echo": cross_terms})

        schema = f"{self._id('merchant_id')}, echo double"
        return self._by_block(
            self._pairs.drop("surplus"), merchants, "hint", compute_cross_terms, schema
        )

    def _id(self, name: str) -> str:
        return f"{name} {dict(self._pairs.dtypes)[name]}"

    @staticmethod
    def _by_block(
        pairs: DataFrame,
        merchants: DataFrame,
        value_col: str,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        replicated = merchants.select(
            explode("blocks").alias("block"), "merchant_id", value_col
        )
        return (
            pairs.groupBy("block")
            .cogroup(replicated.groupBy("block"))
            .applyInArrow(func, schema)
        )


class _SaltedUsers:
    """Pairs for users excluded from the blocks for having too many merchants or a null id.

    Salted joins spread each user across many tasks, at the cost of shuffling per-user aggregates.
    """

    def __init__(self, pairs: DataFrame, shrinkage: float):
        self._pairs, self._shrinkage = pairs, shrinkage
        self._by_user = IterativeSaltedJoin(pairs, ["user_id"])
        self._by_merchant = IterativeSaltedJoin(pairs, ["merchant_id"])

    def close(self) -> None:
        self._by_user.close()
        self._by_merchant.close()

    def weighted_pairs(self) -> DataFrame:
        users = self._pairs.groupBy("user_id").agg(
            (F.sum("total") + self._shrinkage).alias("user_weight"),
            F.sum("surplus").alias("user_surplus"),
        )
        return self._by_user.attach(stage_to_parquet(users)).withColumn(
            "block", lit(None).cast("int")
        )

    def user_effects(self, merchants: DataFrame) -> DataFrame:
        return self._shrunken_means(merchants, expr("surplus - total * effect"))

    def echoes(self, merchants: DataFrame) -> DataFrame:
        users = stage_to_parquet(self._shrunken_means(merchants, expr("total * hint")))
        return self._by_user.attach(users).selectExpr(
            "merchant_id", "total * user_effect AS echo"
        )

    def _shrunken_means(self, merchants: DataFrame, pair_value: Column) -> DataFrame:
        """Return each user's regularized mean of ``pair_value``, which may use merchant columns."""
        return (
            self._by_merchant.attach(merchants)
            .groupBy("user_id")
            .agg(
                F.sum("total").alias("user_payments"),
                (F.sum(pair_value) / (F.sum("total") + self._shrinkage)).alias(
                    "user_effect"
                ),
            )
        )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _index_pairs(
    pairs: pa.Table, merchants: pa.Table
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's user ids and each pair's user index, merchant index and payment count."""
    users = pairs["user_id"].combine_chunks().dictionary_encode()
    merchant_idx = pc.index_in(
        pairs["merchant_id"], merchants["merchant_id"]
    ).to_numpy()
    return (
        users.dictionary,
        users.indices.to_numpy(),
        merchant_idx,
        pairs["total"].to_numpy(),
    )


def _solve_conjugate_gradient(system: _MerchantSystem, tolerance: float) -> DataFrame:
    """Solve the system with the Jacobi-preconditioned conjugate gradient method.

    Uses the Chronopoulos-Gear variant, which needs one reduction per iteration. The matrix is
    diagonally dominant with no positive off-diagonal entries, so the largest residual relative to
    its row sum bounds the error of every effect.
    """
    initial_state = system.equations().selectExpr(
        "*", "0D effect", "0D direction", "0D direction_image"
    )
    state = stage_to_parquet(initial_state)
    prev_rho = None
    alpha = None
    scratch_paths: list[str] = []
    for _ in range(_MAX_PASSES):
        with scratch_step(state.sparkSession, scratch_paths):
            preconditioned = state.withColumn("hint", expr("residual / diagonal"))
            state = stage_to_parquet(system.with_image(preconditioned))
        error, rho, curvature = state.selectExpr(
            "max(abs(residual) / row_sum)",
            "sum(residual * hint)",
            "sum(hint_image * hint)",
        ).first()
        if error is None or error <= tolerance:
            return state
        beta = rho / prev_rho if prev_rho else 0.0
        alpha = rho / (curvature - (beta * rho / alpha if beta else 0.0))
        prev_rho = rho
        state = state.withColumns(
            {
                "direction": expr(f"hint + {beta}D * direction"),
                "direction_image": expr(f"hint_image + {beta}D * direction_image"),
            }
        ).withColumns(
            {
                "effect": expr(f"effect + {alpha}D * direction"),
                "residual": expr(f"residual - {alpha}D * direction_image"),
            }
        )
    raise ArithmeticError(f"the effects are still {error} from the solution")
