"""Repair unvalidated tables into a warehouse that satisfies every declared constraint.

Unlike the quarantine, a repair keeps the payments whose user, merchant or lookup entry is missing,
since dropping them would hide real failures. Each such id gets a placeholder row instead.
"""

from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, struct, to_json

from payrel.operators.integrity import (
    FOREIGN_KEYS,
    first_violated_rule,
    flag_duplicates,
    find_orphan_ids,
    with_default_error_flags,
)
from payrel.operators.joins import SaltedJoin, semi_join_ids, shortlist
from payrel.schema import DIMENSIONS, ROW_ID, TABLES, TXNS, USERS, Field, Table
from payrel.sources.catalog import update_catalogs
from payrel.sources.store import Version, open_store
from payrel.sources.warehouse import MONTH, cluster_payments, read_warehouse
from payrel.star import Star
from payrel.workspace import (
    collect_small,
    scratch_scope,
    run_concurrently,
    stage_to_parquet,
)

REJECTED_TABLE = "set_aside"
PLACEHOLDERS_TABLE = "placeholders"
MERGED_TABLE = "merged"
COUNTS_TABLE = "counts"
UNKNOWN_LABEL = "Unknown"

# The ``rule`` value for an exact duplicate that was merged into another row.
_COPY = "copy"


def repair_lake(lake: Star, target: str) -> Version:
    """Publish the repaired star schema as a warehouse, together with its audit tables.

    Input rows must have a unique ``row_id``. ``set_aside`` lists those that violate a row-level
    rule, duplicate a unique value of an earlier dimension row, or 'conflict' with another payment
    with the same id. Identical payments are deduplicated, with their number of ``copies`` recorded
    in ``merged``. The kept, merged and set-aside ``counts`` sum to each input table's row count.
    """
    spark = lake.txns.sparkSession
    draft = open_store(spark, target).blank_draft()
    with scratch_scope(spark):
        staged_dfs = run_concurrently(
            spark,
            lambda table: stage_to_parquet(_validate_rows(lake[table], table)),
            TABLES,
        )
        validated = dict(zip(TABLES, staged_dfs, strict=True))
        valid_star = Star(
            lambda table: validated[table].where("rule IS NULL").select(table.columns)
        )
        missing_ids = draft.replace(
            PLACEHOLDERS_TABLE, _find_missing_ids(valid_star).hint("rebalance")
        )
        audit_rows = reduce(DataFrame.union, map(_build_audit_rows, staged_dfs, TABLES))
        outputs = {
            table.name: _with_placeholders(valid_star, table, missing_ids)
            for table in DIMENSIONS
        }
        outputs |= {
            REJECTED_TABLE: audit_rows.where(col("reason") != _COPY),
            COUNTS_TABLE: _counts(validated),
        }
        run_concurrently(
            spark, lambda name: draft.replace(name, outputs[name]), outputs
        )
        draft.replace(MERGED_TABLE, _merged(validated[TXNS]).hint("rebalance"))
        draft.replace(TXNS.name, cluster_payments(valid_star.txns), MONTH)
    return update_catalogs(draft.publish())


def read_labelled_payments(repaired: Version) -> DataFrame:
    """Return repaired payments with ``copies`` and dimension labels (null for placeholders)."""
    star = read_warehouse(repaired)
    payments = SaltedJoin(star.txns, [TXNS.key]).attach(repaired.read(MERGED_TABLE))
    for table in DIMENSIONS:
        placeholder_ids = _missing_ids_for_table(
            repaired.read(PLACEHOLDERS_TABLE), table
        )
        label = col("name").alias("user_name") if table is USERS else table.columns[1]
        labels = (
            star[table]
            .join(placeholder_ids, table.key, "left_anti")
            .select(table.key, label)
        )
        payments = SaltedJoin(star.txns, [table.key]).attach(labels, onto=payments)
    label_columns = (
        "user_name",
        "merchant_name",
        "bank_name",
        "mode_name",
        "device_type",
        "reason_text",
    )
    return payments.select(
        *TXNS.columns, expr("nvl(copies, 1) AS copies"), *label_columns
    )


def _validate_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Add a ``rule`` column with the reason each row is excluded, or null if it is kept."""
    rule = first_violated_rule(table).alias("rule")
    validated_df = with_default_error_flags(rows, table).select(
        ROW_ID, *table.columns, rule
    )
    return (
        _merge_duplicates(validated_df)
        if table is TXNS
        else flag_duplicates(validated_df, table, ROW_ID)
    )


def _merge_duplicates(payments: DataFrame) -> DataFrame:
    """Flag exact duplicates and conflicting versions of a payment, and count its ``copies``.

    Only payments with a duplicate id are compared, and each task pre-aggregates its own rows.
    """
    valid_df = payments.where("rule IS NULL")
    duplicate_ids = shortlist(valid_df.groupBy(TXNS.key).count().where("count > 1"))
    duplicate_stats = shortlist(
        semi_join_ids(valid_df, duplicate_ids)
        .groupBy(TXNS.columns)
        .agg(F.count("*").alias("copies"), F.min(ROW_ID).alias("first"))
        .groupBy(TXNS.key)
        .agg(
            *map(expr, ("count(*) versions", "sum(copies) copies", "min(first) first"))
        )
    )
    duplicate_rule = f"CASE WHEN versions > 1 THEN 'conflict' WHEN {ROW_ID} > first THEN '{_COPY}' END"
    joined_df = SaltedJoin(payments, [TXNS.key]).attach(duplicate_stats)
    return joined_df.withColumn("rule", expr(f"nvl(rule, {duplicate_rule})")).drop(
        "versions", "first"
    )


def _merged(payments: DataFrame) -> DataFrame:
    return payments.where("rule IS NULL AND copies > 1").select(TXNS.key, "copies")


def _build_audit_rows(rows: DataFrame, table: Table) -> DataFrame:
    content = to_json(struct(*table.columns)).alias("content")
    table_name = lit(table.name).alias("table_name")
    return rows.select(table_name, ROW_ID, col("rule").alias("reason"), content)


def _counts(validated: dict[Table, DataFrame]) -> DataFrame:
    counts = (
        rows.selectExpr(
            f"'{table.name}' AS table_name",
            "count_if(rule IS NULL) AS kept",
            f"count_if(rule = '{_COPY}') AS merged",
            f"count_if(rule <> '{_COPY}') AS set_aside",
        )
        for table, rows in validated.items()
    )
    return reduce(DataFrame.union, counts)


def _find_missing_ids(star: Star) -> DataFrame:
    table_name = lit([field.references.name for field in FOREIGN_KEYS])[
        col("column_no")
    ]
    columns = (table_name.alias("table_name"), "id", col("uses").alias("payments"))
    return find_orphan_ids(star, []).select(*columns)


def _missing_ids_for_table(missing_ids: DataFrame, table: Table) -> DataFrame:
    return missing_ids.where(col("table_name") == table.name).select(
        col("id").alias(table.key)
    )


def _with_placeholders(star: Star, table: Table, missing_ids: DataFrame) -> DataFrame:
    def build_label(field: Field) -> Column:
        if not field.unique:
            return lit(UNKNOWN_LABEL)
        existing_names = collect_small(
            star[table].select(field.name), f"rows in {table.name}"
        )
        used_prefixes = {name.partition(" ")[0] for (name,) in existing_names}
        candidates = chain(
            [UNKNOWN_LABEL], (f"{UNKNOWN_LABEL}{suffix}" for suffix in count(2))
        )
        prefix = next(prefix for prefix in candidates if prefix not in used_prefixes)
        return concat_ws(" ", lit(prefix), table.key)

    labels = {
        field.name: build_label(field) for field in table.fields[1:] if field.required
    }
    placeholders = _missing_ids_for_table(missing_ids, table).withColumns(labels)
    return star[table].unionByName(placeholders, allowMissingColumns=True)
