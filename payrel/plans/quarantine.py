"""Load valid records from CSV deliveries and quarantine the rest with the rule they violate."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from payrel.operators.integrity import (
    first_violated_rule,
    flag_orphans,
    flag_duplicates,
)
from payrel.operators.ordering import with_row_index
from payrel.schema import DIMENSIONS, TABLES, TXNS, Table
from payrel.sources.csv_dialect import parse_records
from payrel.sources.csv_files import read_located_records
from payrel.sources.store import Version, open_store
from payrel.star import Star
from payrel.workspace import run_concurrently, stage_to_parquet

QUARANTINE_TABLE = "quarantine"
COUNTS_TABLE = "counts"
_LINEAGE_COLUMNS = ("record_id", "delivery", "file_name", "record_no", "record_text")


def read_delivery_records(spark: SparkSession, source: str, delivery: int) -> Star:
    """Read a delivery's raw records for ``load_with_quarantine``, assigning ids in file order."""

    def read_table_records(table: Table) -> DataFrame:
        raw_records = read_located_records(spark, source, table)
        with_ids = with_row_index(raw_records, ["file_name", "record_no"], "record_id")
        return with_ids.withColumn("delivery", lit(delivery))

    return Star(read_table_records)


def load_with_quarantine(records: Star, target: str) -> Version:
    """Publish seven typed tables and a ``quarantine``, partitioned by delivery, plus ``counts``.

    Each table in ``records`` has the columns ``record_id``, ``delivery``, ``file_name``,
    ``record_no`` and ``record_text``. Among duplicates on a unique column, the first valid record
    is loaded. A payment is loaded only if every dimension row it references was loaded.
    """
    spark = records.txns.sparkSession
    draft = open_store(spark, target).draft()
    dfs = run_concurrently(
        spark, lambda table: _validate_records(records[table], table), TABLES
    )
    validated = dict(zip(TABLES, dfs, strict=True))

    def load_table(table: Table) -> DataFrame:
        valid_rows = (
            validated[table].where("rule IS NULL").select(*table.columns, "delivery")
        )
        return draft.replace(table.name, valid_rows, "delivery")

    run_concurrently(spark, load_table, DIMENSIONS)
    loaded = Star(lambda table: draft.read(table.name))
    payments = flag_orphans(validated[TXNS], loaded, by=["delivery"]).withColumn(
        "rule", expr("coalesce(rule, IF(is_orphan, 'reference', NULL))")
    )
    # Stage the result so the joins run once for both outputs. Only rejected records need raw text.
    rejected_text = expr("IF(rule IS NULL, NULL, record_text)")
    validated[TXNS] = stage_to_parquet(
        payments.withColumn("record_text", rejected_text)
    )
    load_table(TXNS)

    rejected = (
        df.where("rule IS NOT NULL").selectExpr(
            f"'{table.name}' AS table_name", *_LINEAGE_COLUMNS, "rule"
        )
        for table, df in validated.items()
    )
    draft.replace(QUARANTINE_TABLE, reduce(DataFrame.union, rejected), "delivery")
    draft.replace(COUNTS_TABLE, _counts(draft))
    return draft.publish()


def _counts(version: Version) -> DataFrame:
    """Count every input record as ``loaded`` or ``quarantined``, per delivery and table."""
    loaded = (
        version.read(table.name).selectExpr("delivery", f"'{table.name}'", "true")
        for table in TABLES
    )
    rejected = version.read(QUARANTINE_TABLE).selectExpr(
        "delivery", "table_name", "false AS sound"
    )
    return (
        reduce(DataFrame.union, loaded, rejected)
        .groupBy("delivery", "table_name")
        .agg(
            expr("count_if(sound) AS loaded"),
            expr("count_if(NOT sound) AS quarantined"),
        )
        .orderBy("delivery", "table_name")
    )


def _validate_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse records and flag the first ``rule`` each violates, up to and including uniqueness."""
    rule = first_violated_rule(table).alias("rule")
    parsed = stage_to_parquet(
        parse_records(records, table).select(*_LINEAGE_COLUMNS, *table.columns, rule)
    )
    return flag_duplicates(parsed, table, "record_id", by=["delivery"])
