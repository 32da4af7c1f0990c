"""Count violations of the schema constraints, which Parquet itself cannot enforce.

The checks take a ``Star`` of either typed tables or parsed CSV records with their error flags.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, bool_or, col, count, expr, lit

from payrel.functions.bitsets import bit_mask, word_index
from payrel.operators.joins import SaltedJoin, is_small, shortlist
from payrel.schema import ID, TABLES, TXNS, Field, Table
from payrel.sources.csv_dialect import MALFORMED, misfit_flag, typed_fields
from payrel.star import Star

# Record-level rules come first, followed by those that depend on other records.
RECORD_RULES = ("malformed", "type", "required", "length", "status")
RULES = (*RECORD_RULES, "unique", "reference")
# Pseudo-rule that counts all of a table's records in the same pass as the checks.
ALL_RECORDS = "records"
FOREIGN_KEYS = tuple(field for field in TXNS.fields if field.references)

_CHECK_KEYS = ("table_name", "column_name", "rule")


@dataclass(frozen=True)
class Check:
    """A rule on one column. ``broken`` is the SQL violation predicate, for ``RECORD_RULES`` only."""

    table: Table
    column: str
    rule: str
    broken: str | None = None

    @property
    def subject(self) -> str:
        return f"'{self.table.name}', '{self.column}', '{self.rule}'"


def build_checks(table: Table) -> list[Check]:
    """Build a table's checks in ``RULES`` order."""
    checks = [Check(table, "*", "malformed", MALFORMED)]
    for field in table.fields:
        name = field.name
        parse_failed = MALFORMED
        if field in typed_fields(table):
            checks.append(Check(table, name, "type", misfit_flag(field)))
            parse_failed = f"({MALFORMED} OR {misfit_flag(field)})"
        if field.required:
            checks.append(
                Check(table, name, "required", f"{name} IS NULL AND NOT {parse_failed}")
            )
        if field.max_length:
            too_long = f"length(rtrim({name})) > {field.max_length}"
            checks.append(Check(table, name, "length", too_long))
        if field.allowed:
            allowed = ", ".join(map(repr, field.allowed))
            checks.append(Check(table, name, "status", f"{name} NOT IN ({allowed})"))
        if field.unique:
            checks.append(Check(table, name, "unique"))
        if field.references:
            checks.append(Check(table, name, "reference"))
    return sorted(checks, key=lambda check: RULES.index(check.rule))


def first_violated_rule(table: Table) -> Column:
    """Return the first of the ``RECORD_RULES`` that a parsed record violates, or null if none."""
    cases = [
        f"WHEN {check.broken} THEN '{check.rule}'"
        for check in build_checks(table)
        if check.broken
    ]
    return expr(f"CASE {' '.join(cases)} END")


def count_violations(
    star: Star, rules: Collection[str] = RULES, batches: DataFrame | None = None
) -> DataFrame:
    """Count ``violations`` per table, column and rule, including zero counts.

    To validate several batches of records separately, such as deliveries, list them in
    ``batches``; its columns must exist in every table.
    """
    if batches is None:
        batches = star.txns.sparkSession.range(0, 1, numPartitions=1).select()
    by = batches.columns
    checks = [
        check
        for table in TABLES
        for check in build_checks(table)
        if check.rule in rules
    ]
    checks += [
        Check(table, "*", ALL_RECORDS, "true")
        for table in TABLES
        if ALL_RECORDS in rules
    ]
    zero_counts = _build_stack_expr(
        [f"{check.subject}, 0L" for check in checks], *_CHECK_KEYS, "violations"
    )
    counts = [batches.selectExpr(*by, zero_counts)]
    for table in TABLES:
        if record_checks := [
            check for check in checks if check.table is table and check.broken
        ]:
            counts.append(
                _count_record_violations(
                    with_default_error_flags(star[table], table), record_checks, by
                )
            )
    if "unique" in rules:
        counts.append(_count_duplicates(star, by))
    if "reference" in rules:
        counts.append(_count_orphans(star, by))
    return (
        _union_by_name(counts)
        .groupBy(*by, *_CHECK_KEYS)
        .agg(F.sum("violations").alias("violations"))
    )


def flag_duplicates(
    df: DataFrame, table: Table, order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Among rows with a null ``rule``, set it to 'unique' on all but a value's first occurrence.

    Only the duplicated values are joined back, so the wide rows are not shuffled unless there
    are too many duplicates to broadcast.
    """
    flagged = df
    for column in (field.name for field in table.fields if field.unique):
        duplicates = shortlist(
            df.where("rule IS NULL")
            .groupBy(*by, column)
            .agg(F.min(order_by).alias("first_holder"), count("*").alias("holders"))
            .where("holders > 1")
        )
        flagged = (
            SaltedJoin(df, [*by, column])
            .attach(duplicates, onto=flagged)
            .withColumn(
                "rule",
                expr(f"nvl(rule, IF({order_by} > first_holder, 'unique', NULL))"),
            )
            .drop("first_holder", "holders")
        )
    return flagged


def flag_orphans(
    payments: DataFrame, dimensions: Star, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_orphan``: whether any non-null foreign key is missing from its dimension.

    Payments are joined to the orphan ids rather than to the dimensions. There are normally few
    enough orphan ids to broadcast, regardless of the number of users and merchants.
    """
    orphan_ids = shortlist(find_orphan_ids(dimensions.replacing(txns=payments), by))
    flagged = payments
    all_fit_broadcast = is_small(orphan_ids)
    for index, field in enumerate(FOREIGN_KEYS):
        missing_ids = orphan_ids.where(f"column_no = {index}").selectExpr(
            *by, f"id AS {field.name}", f"true AS missing_{index}"
        )
        # Size each foreign key's ids separately, or one large set would make all six joins shuffle.
        missing_ids = missing_ids if all_fit_broadcast else shortlist(missing_ids)
        flagged = SaltedJoin(payments, [*by, field.name]).attach(
            missing_ids, onto=flagged
        )
    flags = ", ".join(f"missing_{index}" for index in range(len(FOREIGN_KEYS)))
    return flagged.selectExpr(
        *payments.columns, f"coalesce({flags}, false) AS is_orphan"
    )


def find_orphan_ids(star: Star, by: Sequence[str]) -> DataFrame:
    """Return each ``id`` missing from its dimension, with its foreign key index and ``uses`` count.

    Aggregating the union of foreign and dimension keys, instead of joining them, combines a hot
    key's rows before the shuffle and needs only one shuffle for all six columns.
    """
    fk_entries = [f"{index}, {field.name}" for index, field in enumerate(FOREIGN_KEYS)]
    referenced_ids = star.txns.selectExpr(
        *by, _build_stack_expr(fk_entries, "column_no", "id"), "false AS supplied"
    )
    dimension_ids = [
        star[field.references].selectExpr(
            *by,
            f"{index} AS column_no",
            f"{field.references.key} AS id",
            "true AS supplied",
        )
        for index, field in enumerate(FOREIGN_KEYS)
    ]
    return (
        _union_by_name([referenced_ids, *dimension_ids])
        .groupBy(*by, "column_no", "id")
        .agg(count("id").alias("uses"), bool_or("supplied").alias("supplied"))
        .where("uses > 0 AND NOT supplied")
    )


def with_default_error_flags(df: DataFrame, table: Table) -> DataFrame:
    """Add the parse error flags, all set to false, to typed rows that lack them."""
    if MALFORMED in df.columns:
        return df
    flags = [MALFORMED, *map(misfit_flag, typed_fields(table))]
    return df.selectExpr("*", *(f"false AS {flag}" for flag in flags))


def _count_record_violations(
    records: DataFrame, checks: Sequence[Check], by: list[str]
) -> DataFrame:
    count_exprs = [
        expr(f"count_if({check.broken}) AS n{i}") for i, check in enumerate(checks)
    ]
    stack_rows = [f"{check.subject}, n{i}" for i, check in enumerate(checks)]
    counts = records.groupBy(*by).agg(*count_exprs)
    return counts.selectExpr(
        *by, _build_stack_expr(stack_rows, *_CHECK_KEYS, "violations")
    )


def _count_duplicates(star: Star, by: list[str]) -> DataFrame:
    """Count occurrences beyond each value's first, for all unique columns in one shuffle.

    Each task sets one bit per id in a bitset. A word's duplicate count is its row count minus its
    popcount, so dense ids cost one shuffled row per 64 ids. A string is treated as a one-bit word.
    """

    def build_bitset_columns(field: Field) -> list[Column]:
        if field.data_type == ID:
            return [
                word_index(field.name).alias("word"),
                bit_mask(field.name).alias("bit"),
            ]
        return [col(field.name).alias("text"), lit(1).cast("long").alias("bit")]

    unique_columns = [
        (table, field) for table in TABLES for field in table.fields if field.unique
    ]
    values = _union_by_name(
        star[table]
        .dropna(subset=field.name)
        .select(*by, lit(index).alias("column_no"), *build_bitset_columns(field))
        for index, (table, field) in enumerate(unique_columns)
    )
    return (
        values.groupBy(*by, "column_no", "word", "text")
        .agg((count("*") - bit_count(bit_or("bit"))).alias("violations"))
        .where("violations > 0")
        .select(
            *by,
            lit([table.name for table, _ in unique_columns])[col("column_no")].alias(
                "table_name"
            ),
            lit([field.name for _, field in unique_columns])[col("column_no")].alias(
                "column_name"
            ),
            lit("unique").alias("rule"),
            "violations",
        )
    )


def _count_orphans(star: Star, by: list[str]) -> DataFrame:
    return find_orphan_ids(star, by).select(
        *by,
        lit(TXNS.name).alias("table_name"),
        lit([field.name for field in FOREIGN_KEYS])[col("column_no")].alias(
            "column_name"
        ),
        lit("reference").alias("rule"),
        col("uses").alias("violations"),
    )


def _build_stack_expr(rows: Sequence[str], *column_names: str) -> str:
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({', '.join(column_names)})"


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
