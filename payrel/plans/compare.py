"""Diff successive CSV deliveries to show what a full reload would change."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from payrel.schema import TABLES, Table
from payrel.sources.csv_dialect import parse_records
from payrel.sources.store import Version, open_store
from payrel.star import Star
from payrel.workspace import (
    literal_rows,
    scratch_scope,
    run_concurrently,
    stage_to_parquet,
)

COUNTS_TABLE = "counts"
_OUTCOMES = ("added", "removed", "changed", "skipped")


def compare_deliveries(
    records: Star, deliveries: Sequence[int], target: str
) -> Version:
    """Publish a row-level diff per table between each delivery and the previous one.

    ``records`` provides each table's ``record_id``, ``delivery`` and ``record_text``. Each diff row
    has the ``old`` and ``new`` typed values. Records are deduplicated by key, keeping the first.
    Records without a parseable key are skipped; ``counts`` reports them with the other outcomes.
    """
    spark = records.txns.sparkSession
    draft, deliveries = open_store(spark, target).blank_draft(), sorted(deliveries)

    def compare_table(table: Table) -> DataFrame:
        diff = stage_to_parquet(
            _diff_deliveries(parse_records(records[table], table), table, deliveries)
        )
        draft.replace(table.name, diff.where("change <> 'skipped'").drop("records"))
        return diff.selectExpr("delivery", f"'{table.name}'", "change", "records")

    zero_counts = [
        (delivery, table.name, None, 0)
        for delivery in deliveries[1:]
        for table in TABLES
    ]
    zero_counts = literal_rows(
        spark, zero_counts, "delivery int, table_name string, change string, rows long"
    )
    totals = [
        expr(f"sum(IF(change = '{name}', rows, 0)) AS {name}") for name in _OUTCOMES
    ]
    with scratch_scope(spark):
        outcomes = reduce(
            DataFrame.union, run_concurrently(spark, compare_table, TABLES), zero_counts
        )
        counts = outcomes.groupBy("delivery", "table_name").agg(*totals)
        draft.replace(COUNTS_TABLE, counts.orderBy("delivery", "table_name"))
    return draft.publish()


def read_all_changes(version: Version) -> DataFrame:
    """Union the diffs of all seven tables, excluding the old and new values."""
    diffs = (
        version.read(table.name).selectExpr(
            "delivery",
            f"'{table.name}' AS table_name",
            "row_key",
            "change",
            "changed_columns",
        )
        for table in TABLES
    )
    return reduce(DataFrame.union, diffs)


def _diff_deliveries(
    parsed: DataFrame, table: Table, deliveries: Sequence[int]
) -> DataFrame:
    """Diff deliveries, treating each record as ``new`` in its own and ``old`` in the next.

    Grouping the two sides instead of joining them combines duplicate keys before the shuffle.
    """
    delivery_ids = lit(list(deliveries)).cast("array<int>")
    position = array_position(delivery_ids, col("delivery")).cast("int")
    sides = array(when(position > 1, col("delivery")), get(delivery_ids, position))
    value_columns = table.columns[1:]
    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_columns
    )
    return (
        parsed.select(
            posexplode(sides).alias("side", "delivery"),
            col(table.key).alias("row_key"),
            "record_id",
            struct(*value_columns).alias("cells"),
        )
        .where("delivery IS NOT NULL")
        .groupBy("delivery", "row_key")
        .agg(
            expr("min_by(cells, record_id) FILTER (WHERE side = 1) AS old"),
            expr("min_by(cells, record_id) FILTER (WHERE side = 0) AS new"),
            expr("count_if(side = 0) AS records"),
        )
        .where("row_key IS NULL OR NOT old <=> new")
        .selectExpr(
            "delivery",
            "row_key",
            "CASE WHEN row_key IS NULL THEN 'skipped' WHEN old IS NULL THEN 'added'"
            " WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"IF(change = 'changed', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
            "old",
            "new",
            "IF(row_key IS NULL, records, 1) AS records",
        )
    )
