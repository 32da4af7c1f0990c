"""The warehouse: a versioned store of the seven typed tables, with payments partitioned by month."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from payrel.functions.clock import bucket
from payrel.functions.periods import ALL_TIME, Period, build_period_function_sql
from payrel.operators.tallies import with_time_buckets
from payrel.schema import DIMENSIONS, FILTER_COLUMNS, TABLES, TXNS, Table
from payrel.sources.catalog import update_catalogs
from payrel.sources.store import Version, open_store
from payrel.star import Star
from payrel.workspace import run_concurrently

MONTH = "month"
# Parquet has no indexes. Month partitions and this sort order let its statistics skip most data
# for filters on time, status, bank and mode. Including the ID lets skewed keys be split evenly.
_CLUSTERING_COLUMNS = (MONTH, *FILTER_COLUMNS, "txn_id")
_MONTH_FOLDER = re.compile(r"([+-]?\d+)-(\d\d)-01")


def cluster_payments(payments_df: DataFrame) -> DataFrame:
    """Add ``month`` to payments, then range-partition and sort them by the clustering columns."""
    with_month = payments_df.withColumn(MONTH, bucket(MONTH))
    return with_month.repartitionByRange(*_CLUSTERING_COLUMNS).sortWithinPartitions(
        *_CLUSTERING_COLUMNS
    )


def write_payments(payments_df: DataFrame, warehouse_path: str) -> Version:
    """Overwrite the payments table, partitioned by month, and publish the new version."""
    draft = open_store(payments_df.sparkSession, warehouse_path).draft()
    draft.replace(TXNS.name, cluster_payments(payments_df), MONTH)
    return update_catalogs(draft.publish())


def write_warehouse(star: Star, warehouse_path: str, **notes: object) -> Version:
    """Write the dimensions, then the payments, and publish all seven tables atomically."""
    spark = star.txns.sparkSession
    draft = open_store(spark, warehouse_path).draft()
    run_concurrently(
        spark, lambda table: draft.replace(table.name, star[table]), DIMENSIONS
    )
    draft.replace(TXNS.name, cluster_payments(star.txns), MONTH)
    return update_catalogs(draft.publish(**notes))


def read_payments(version: Version, period: Period = ALL_TIME) -> DataFrame:
    """Read the payments whose payment time falls within ``period``.

    Partitions are pruned using the manifest, so months outside the period are never listed.
    """
    if period == ALL_TIME:
        return version.read(TXNS.name)
    months = stored_months(version, period.touches)
    return version.read_partitions(TXNS.name, months).where(period.holds())


def stored_months(version: Version, predicate: Callable[[int, int], bool]) -> set[str]:
    """Return the payment partition values whose year and month satisfy ``predicate``."""
    matches = filter(None, map(_MONTH_FOLDER.fullmatch, version.partitions(TXNS.name)))
    return {match[0] for match in matches if predicate(int(match[1]), int(match[2]))}


def read_warehouse(
    version: Version, with_month: bool = False, period: Period = ALL_TIME
) -> Star:
    """Read the star schema at a published version. Filters on ``month`` prune payment partitions."""

    def load_table(table: Table) -> DataFrame:
        if table is not TXNS:
            return version.read(table.name).select(table.columns)
        return read_payments(version, period).select(
            table.columns + [MONTH] * with_month
        )

    return Star(load_table)


def register_star(star: Star, with_month: bool = False) -> Star:
    """Register the seven tables as temporary views, replacing any existing ones.

    Return a ``Star`` backed by those views. ``with_month`` adds the ``month`` column to payments
    and registers ``txns_between(since, until)``, which reads only the months in a period.
    """
    spark = star.txns.sparkSession
    for table in TABLES:
        cast_exprs = [
            f"CAST({field.name} AS {field.data_type}) {field.name}"
            for field in table.fields
        ]
        extra_columns = [MONTH] if with_month and table is TXNS else []
        df = with_time_buckets(star[table], extra_columns).selectExpr(
            *cast_exprs, *extra_columns
        )
        for name in (table.name, *table.aliases):
            df.createOrReplaceTempView(name)
    if with_month:
        function_sql = build_period_function_sql(TXNS.name, [*TXNS.columns, MONTH])
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function_sql}")
    return Star.of({table.name: spark.table(table.name) for table in TABLES})
