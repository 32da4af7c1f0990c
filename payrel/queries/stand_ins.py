"""Synthetic data sized to match the stored star schema, for use where real data is not allowed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from payrel.functions.clock import buckets
from payrel.functions.draws import SeededRandom
from payrel.functions.measures import is_failed
from payrel.operators.tallies import with_labels
from payrel.plans.generate import generate_delivery
from payrel.schema import BANKS, DIMENSIONS, MODES, TXNS, USERS, Table
from payrel.sources.csv_files import read_csv_star, write_csv_star
from payrel.sources.parquet import read_star
from payrel.synthesis import dimensions, payments
from payrel.workspace import scratch_folder

_DICE = SeededRandom(TXNS.key)


def generate_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Write six synthetic dimension tables as CSV and return the union of their rows."""
    star = read_star(spark, folder)
    output_path = scratch_folder(spark, "dimensions")
    generated = dimensions.generate_dimensions(
        star, star.users.count(), star.merchants.count()
    )
    write_csv_star(generated, output_path, DIMENSIONS)
    csv_star = read_csv_star(spark, output_path)

    def to_common_schema(table: Table) -> DataFrame:
        key, label, *details = table.columns
        return csv_star[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"{key} AS id",
            f"{label} AS label",
            f"{details[0] if details else 'NULL'} AS detail",
            "signup_date" if table is USERS else "NULL",
        )

    return reduce(DataFrame.union, map(to_common_schema, DIMENSIONS))


def with_txn_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a timestamp for each payment, following a growth trend and a daily traffic curve."""
    txn_ids = read_star(spark, folder).txns.select("txn_id")
    return payments.with_txn_time(txn_ids, _DICE, name="drawn_time")


def with_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Sample an amount for each payment from a long-tailed distribution scaled by payment mode."""
    star = read_star(spark, folder)
    txn_modes = with_labels(star.txns, star, [MODES]).select("txn_id", "mode_name")
    return payments.with_amount(txn_modes, _DICE, name="drawn_amount")


def with_failure_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a reason for each failed payment, weighted by bank, mode and hour."""
    star = read_star(spark, folder)
    failures = with_labels(star.txns.where(is_failed()), star, [BANKS, MODES])
    sampled_reasons = payments.with_failure_reason(
        failures.withColumns(buckets("hour")),
        star.reasons,
        _DICE,
        name="drawn_reason_id",
    )
    return sampled_reasons.select("txn_id", "drawn_reason_id")


def generate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write a delivery of synthetic payments for the stored dimensions and return the payments."""
    star = read_star(spark, folder)
    return generate_delivery(
        star, star.txns.count(), scratch_folder(spark, "delivery")
    ).star.txns
