"""Queries that read, validate and load the archived CSV deliveries."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from payrel.operators.audit import table_row_counts
from payrel.operators.dashboard import SELECT_ALL, Selection
from payrel.operators.integrity import FOREIGN_KEYS, count_violations
from payrel.plans import compare, dashboard, load, quarantine, report
from payrel.plans.dashboard_cells import AUDIT, current_cells
from payrel.queries.sql_parts import (
    DEVICE,
    FAILURE_COUNT,
    IN_SEGMENT,
    REVENUE_LOST,
    REVENUE_LOST_OR_NULL,
    PARSED_ARCHIVE,
    PAYMENT_COLUMNS,
    FAILURE_RATE,
)
from payrel.schema import (
    LOOKUPS,
    REASONS,
    ROUTE_LOOKUPS,
    TABLES,
    TEXT,
    TXNS,
    USERS,
    Table,
)
from payrel.sources.archive import Archive
from payrel.sources.csv_files import read_csv_table
from payrel.sources.warehouse import read_warehouse
from payrel.star import Star
from payrel.workspace import (
    collect_small,
    literal_rows,
    scratch_folder,
    run_concurrently,
)

SELECTIONS = {
    "all": SELECT_ALL,
    "chosen": Selection(["Zorvani Bank", "Velmora Bank"], ["Instant", "Portal"]),
    "cards": Selection(modes=["Credit", "Debit"]),
    "none": Selection(banks=[]),
}

_DASHBOARD_TABLES = (TXNS, *LOOKUPS)
_FIGURES = (
    "panel string, label string, total bigint, failed bigint, failure_rate decimal(5,2),"
    " revenue_lost decimal(22,2)"
)


def _run_per_delivery(
    spark: SparkSession,
    folder: str,
    tables: Sequence[Table],
    job: Callable[[str], DataFrame | None],
    ddl: str,
) -> DataFrame:
    """Run a job on each delivery's CSV folder and union the results with a ``delivery`` column."""
    sources = Archive(spark, folder).unpack(tables)
    results = zip(sources, run_concurrently(spark, job, sources.values()), strict=True)
    dfs = (
        df.selectExpr(str(delivery), "*") for delivery, df in results if df is not None
    )
    return reduce(DataFrame.union, dfs, literal_rows(spark, [], f"delivery int, {ddl}"))


def _scan(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return _run_per_delivery(
        spark,
        folder,
        [table],
        lambda source: read_csv_table(spark, source, table),
        table.ddl,
    )


def _run_checks(
    spark: SparkSession, folder: str, *rules: str, tables: Sequence[Table] = TABLES
) -> DataFrame:
    archive = Archive(spark, folder)
    return count_violations(archive.parsed(), rules, archive.deliveries(tables))


def _violation_predicates_sql(table: Table, rule: str) -> dict[str, str]:
    """Map each column to a SQL predicate matching records that violate a row-level rule."""
    fields = table.fields
    return {
        "malformed": {"*": "malformed"},
        "type": {
            f.name: f"{f.name}_cell IS NOT NULL AND {f.name} IS NULL"
            for f in fields
            if f.data_type != TEXT
        },
        "required": {
            f.name: f"NOT malformed AND {f.name}_cell IS NULL"
            for f in fields
            if f.required
        },
        "length": {
            f.name: f"length(rtrim({f.name}, ' ')) > {f.max_length}"
            for f in fields
            if f.max_length
        },
        "status": {f.name: f"{f.name} NOT IN {f.allowed}" for f in fields if f.allowed},
    }[rule]


def _count_sql(table: Table, column: str, rule: str, count: str, join: str = "") -> str:
    return f"""
    SELECT delivery, '{table.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
           {count} AS violations
    FROM deliveries LEFT JOIN parsed_{table.name} USING (delivery) {join} GROUP BY delivery"""


def _violation_counts_sql(*rules: str) -> str:
    return " UNION ALL ".join(
        _count_sql(table, column, rule, f"count(*) FILTER ({predicate})")
        for table in TABLES
        for rule in rules
        for column, predicate in _violation_predicates_sql(table, rule).items()
    )


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read every delivery's payment files as typed rows, without enforcing constraints."""
    return _scan(spark, folder, TXNS)


CSV_SCAN_SQL = f"""
WITH {PARSED_ARCHIVE} SELECT delivery, {PAYMENT_COLUMNS} FROM parsed_txns WHERE NOT malformed"""


def csv_scan_users(spark: SparkSession, folder: str) -> DataFrame:
    """Read every delivery's user files as typed rows, preserving quoted commas and line breaks."""
    return _scan(spark, folder, USERS)


CSV_SCAN_USERS_SQL = f"""
WITH {PARSED_ARCHIVE}
SELECT delivery, user_id, name, city, signup_date FROM parsed_users WHERE NOT malformed"""


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates in each primary key and unique name column, per delivery."""
    return _run_checks(spark, folder, "unique")


_REPEATS = " UNION ALL ".join(
    _count_sql(
        table,
        field.name,
        "unique",
        f"count({field.name}) - count(DISTINCT {field.name})",
    )
    for table in TABLES
    for field in table.fields
    if field.unique
)
CHECK_UNIQUE_SQL = f"WITH {PARSED_ARCHIVE} {_REPEATS}"


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column, per delivery."""
    return _run_checks(spark, folder, "required")


CHECK_NOT_NULL_SQL = f"WITH {PARSED_ARCHIVE} {_violation_counts_sql('required')}"


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count payments whose foreign keys have no match in the same delivery, per delivery."""
    return _run_checks(spark, folder, "reference")


_ORPHANS = " UNION ALL ".join(
    _count_sql(
        TXNS,
        field.name,
        "reference",
        f"count({field.name}) - count(known)",
        f"""LEFT JOIN (SELECT DISTINCT delivery, {field.name}, true AS known
                       FROM parsed_{field.references.name}) USING (delivery, {field.name})""",
    )
    for field in FOREIGN_KEYS
)
CHECK_FOREIGN_KEYS_SQL = f"WITH {PARSED_ARCHIVE} {_ORPHANS}"


def check_status_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Count payments with a status other than SUCCESS or FAILED, per delivery."""
    return _run_checks(spark, folder, "status", tables=[TXNS])


CHECK_STATUS_DOMAIN_SQL = f"""
WITH {PARSED_ARCHIVE}
FROM ({_violation_counts_sql("status")}) WHERE delivery IN (SELECT delivery FROM csv_records)"""


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Count values that exceed each text column's maximum length, per delivery."""
    return _run_checks(spark, folder, "length")


CHECK_LENGTHS_SQL = f"WITH {PARSED_ARCHIVE} {_violation_counts_sql('length')}"


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Count malformed records and values that are invalid for their column's type, per delivery."""
    return _run_checks(spark, folder, "malformed", "type")


CHECK_TYPES_SQL = f"WITH {PARSED_ARCHIVE} {_violation_counts_sql('malformed', 'type')}"


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deliveries in order into a new warehouse, logging live row counts after each."""
    warehouse = scratch_folder(spark, "warehouse")
    delivery_by_source = {
        source: delivery for delivery, source in Archive(spark, folder).unpack().items()
    }
    log_rows, live_delivery, live_counts = [], None, {}
    for result in load.load_deliveries(spark, list(delivery_by_source), warehouse):
        published_delivery = delivery_by_source.get(result.live.notes.get("source"))
        if published_delivery != live_delivery:
            live_delivery, live_counts = published_delivery, dict(
                table_row_counts(read_warehouse(result.live)).collect()
            )
        log_rows += [
            (
                delivery_by_source[result.source],
                name,
                count,
                result.accepted,
                live_delivery,
                live_counts.get(name, 0),
            )
            for name, count in sorted(result.records.items())
        ]
    return literal_rows(
        spark,
        log_rows,
        "delivery int, table_name string, records bigint, accepted boolean, live_delivery int,"
        " live_rows bigint",
    )


_OWN_RULES = ("malformed", "type", "required", "length", "status")
_VERDICTS = f"""verdicts AS (
    SELECT delivery, sum(violations) = 0 AS accepted
    FROM ({_violation_counts_sql(*_OWN_RULES)} UNION ALL {_REPEATS} UNION ALL {_ORPHANS})
    GROUP BY delivery)"""
LOAD_STAR_SQL = f"""
WITH {PARSED_ARCHIVE}, {_VERDICTS},
attempts AS (
    SELECT delivery, table_name, count(*) FILTER (record_no <> 0) AS records, accepted
    FROM (SELECT *, unnest({[table.name for table in TABLES]}) AS table_name FROM verdicts)
    LEFT JOIN archive USING (delivery, table_name) GROUP BY ALL)
SELECT *, max(delivery) FILTER (accepted) OVER so_far AS live_delivery,
       coalesce(arg_max(records, delivery) FILTER (accepted) OVER so_far, 0) AS live_rows
FROM attempts WINDOW so_far AS (PARTITION BY table_name ORDER BY delivery)"""


def load_and_analyse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest valid delivery, publish its analyses and return failure metrics by bank."""
    delivery_by_source = {
        source: delivery for delivery, source in Archive(spark, folder).unpack().items()
    }
    warehouse = scratch_folder(spark, "warehouse")
    target = scratch_folder(spark, "report")
    attempts, analyses = report.load_and_analyse(
        spark, list(delivery_by_source), warehouse, target
    )
    if analyses is None:
        return literal_rows(
            spark,
            [],
            "delivery int, bank_name string, total_txns bigint, failed_txns bigint,"
            " failure_rate_pct decimal(5,2), revenue_lost decimal(22,2)",
        )
    delivery = delivery_by_source[attempts[-1].source]
    return analyses.read("failure_by_bank").selectExpr(f"{delivery} AS delivery", "*")


LOAD_AND_ANALYSE_SQL = f"""
WITH {PARSED_ARCHIVE}, {_VERDICTS}
SELECT delivery, bank_name, count(*) AS total_txns, {FAILURE_COUNT} AS failed_txns,
       {FAILURE_RATE} AS failure_rate_pct, {REVENUE_LOST_OR_NULL} AS revenue_lost
FROM parsed_txns JOIN parsed_banks USING (delivery, bank_id)
WHERE delivery = (SELECT max(delivery) FROM verdicts WHERE accepted) GROUP BY ALL"""


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery's valid records and list quarantined ones with the rule they violate."""
    records = Star(Archive(spark, folder).records)
    loaded = quarantine.load_with_quarantine(
        records, scratch_folder(spark, "quarantine")
    )
    return loaded.read(quarantine.QUARANTINE_TABLE).select(
        "table_name", "record_id", "delivery", "rule"
    )


def _validation_sql(table: Table) -> str:
    row_rule_cases = " ".join(
        f"WHEN {predicate} THEN '{rule}'"
        for rule in _OWN_RULES
        for predicate in _violation_predicates_sql(table, rule).values()
    )
    is_duplicate = " OR ".join(
        f"record_id > min(record_id) FILTER (fault IS NULL) OVER (PARTITION BY delivery, {f.name})"
        for f in table.fields
        if f.unique
    )
    is_orphan = " OR ".join(
        f"""own.{f.name} IS NOT NULL AND own.{f.name} NOT IN (
            SELECT {f.name} FROM judged_{f.references.name} other
            WHERE other.delivery = own.delivery AND other.rule IS NULL)"""
        for f in table.fields
        if f.references
    )
    return f"""judged_{table.name} AS (
        SELECT *, CASE WHEN fault IS NOT NULL THEN fault WHEN {is_duplicate} THEN 'unique'
                       WHEN {is_orphan or "false"} THEN 'reference' END AS rule
        FROM (SELECT *, CASE {row_rule_cases} END AS fault FROM parsed_{table.name}) own)"""


LOAD_WITH_QUARANTINE_SQL = f"""
WITH {PARSED_ARCHIVE}, {", ".join(map(_validation_sql, TABLES))}
SELECT table_name, record_id, delivery, rule
FROM ({" UNION ALL BY NAME ".join(f"FROM judged_{table.name}" for table in TABLES)})
WHERE rule IS NOT NULL"""


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard tables from each delivery's files and return all panel metrics."""

    def refresh(source: str) -> DataFrame | None:
        panels = dashboard.refresh_dashboard(
            spark, source, scratch_folder(spark, "dashboard")
        )
        return (
            panels.read(dashboard.FIGURES_TABLE)
            if dashboard.FIGURES_TABLE in panels
            else None
        )

    return _run_per_delivery(spark, folder, _DASHBOARD_TABLES, refresh, _FIGURES)


_LABELLED = f"""labelled AS (
    SELECT delivery, status, amount, 'all' AS kpi, bank_name AS bank, mode_name AS mode,
           IF(coalesce(device_type, os_version) IS NULL, NULL, {DEVICE}) AS device,
           hour(txn_time)::TEXT AS hour, strftime(txn_time, '%Y-%m') AS month,
           strftime(txn_time, '%a %-H') AS heatmap,
           IF(status = 'FAILED', reason_text, NULL) AS reason,
           IF({IN_SEGMENT}, 'all', NULL) AS pocket
    FROM parsed_txns JOIN parsed_banks USING (delivery, bank_id)
    JOIN parsed_payment_modes USING (delivery, mode_id)
    JOIN parsed_devices USING (delivery, device_id)
    LEFT JOIN parsed_failure_reasons USING (delivery, reason_id)
    WHERE bank_name IS NOT NULL AND mode_name IS NOT NULL)"""


def _panel_metrics_sql(selection: Selection) -> str:
    filters = {"bank": selection.banks, "mode": selection.modes}
    predicates = [
        f"{column} IN {values}"
        for column, values in filters.items()
        if values is not None
    ]
    return f"""
    SELECT delivery, panel, label, count(*) AS total, {FAILURE_COUNT} AS failed, {FAILURE_RATE} AS failure_rate,
           {REVENUE_LOST} AS revenue_lost
    FROM (UNPIVOT (FROM labelled WHERE {" AND ".join(predicates) or "true"})
          ON COLUMNS(* EXCLUDE (delivery, status, amount)) INTO NAME panel VALUE label)
    GROUP BY ALL"""


DASHBOARD_REFRESH_SQL = (
    f"WITH {PARSED_ARCHIVE}, {_LABELLED} {_panel_metrics_sql(SELECT_ALL)}"
)


def dashboard_reselect(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the aggregate from each delivery in turn and query it with four filter selections."""
    aggregate_dir = scratch_folder(spark, "aggregate")
    results = [literal_rows(spark, [], f"delivery int, selection string, {_FIGURES}")]
    for delivery, source in Archive(spark, folder).unpack(_DASHBOARD_TABLES).items():
        for name, selection in SELECTIONS.items():
            cells = current_cells(spark, source, aggregate_dir)
            metrics_df = dashboard.compute_selection_metrics(cells, selection)
            results.append(metrics_df.selectExpr(str(delivery), f"'{name}'", "*"))
    return reduce(DataFrame.union, results)


DASHBOARD_RESELECT_SQL = f"WITH {PARSED_ARCHIVE}, {_LABELLED}" + " UNION ALL ".join(
    f"SELECT delivery, '{name}' AS selection, * EXCLUDE (delivery) FROM ({_panel_metrics_sql(selection)})"
    for name, selection in SELECTIONS.items()
)


def dashboard_read_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the data the dashboard skipped, nulled, dropped or double-counted, per delivery."""

    def run_audit(source: str) -> DataFrame:
        target = scratch_folder(spark, "dashboard")
        return dashboard.refresh_dashboard(spark, source, target).read(AUDIT)

    return _run_per_delivery(
        spark,
        folder,
        _DASHBOARD_TABLES,
        run_audit,
        "table_name string, records bigint, malformed bigint, misfit_cells bigint, shown bigint,"
        " dropped bigint, dropped_loss decimal(22,2), view_rows bigint",
    )


def _read_counts_sql(table: Table) -> str:
    invalid_counts = (
        f"count(*) FILTER ({predicate})"
        for predicate in _violation_predicates_sql(table, "type").values()
    )
    return f"""
    SELECT delivery, '{table.name}' AS table_name, count(record_id) AS records,
           count(*) FILTER (malformed) AS malformed, {" + ".join(invalid_counts)} AS misfit_cells
    FROM deliveries LEFT JOIN parsed_{table.name} USING (delivery) GROUP BY delivery"""


def _match_count_sql(table: Table) -> str:
    unique_columns = [field.name for field in table.fields if field.unique]
    return f"""(SELECT count({unique_columns[-1]}) FROM parsed_{table.name}
                WHERE delivery = payment.delivery AND {table.key} = payment.{table.key})"""


DASHBOARD_READ_AUDIT_SQL = f"""
WITH {PARSED_ARCHIVE},
matched AS (
    SELECT delivery, status, amount,
           {" * ".join(map(_match_count_sql, ROUTE_LOOKUPS))} * greatest({_match_count_sql(REASONS)}, 1) AS n
    FROM parsed_txns payment WHERE NOT malformed),
outcomes AS (
    SELECT delivery, 'txns' AS table_name, count(*) FILTER (n > 0) AS shown,
           count(*) FILTER (n = 0) AS dropped,
           sum(IF(n = 0 AND status = 'FAILED', coalesce(amount, 0), 0))::DECIMAL(22, 2)
               AS dropped_loss,
           sum(coalesce(n, 0))::BIGINT AS view_rows
    FROM deliveries LEFT JOIN matched USING (delivery) GROUP BY delivery)
FROM ({" UNION ALL ".join(map(_read_counts_sql, _DASHBOARD_TABLES))})
LEFT JOIN outcomes USING (delivery, table_name)"""


def compare_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows added, removed or changed between consecutive deliveries."""
    archive = Archive(spark, folder)
    delivery_ids = [
        delivery for (delivery,) in collect_small(archive.deliveries(), "deliveries")
    ]
    target = scratch_folder(spark, "differences")
    return compare.read_all_changes(
        compare.compare_deliveries(Star(archive.records), delivery_ids, target)
    )


def _changes_sql(table: Table) -> str:
    deduplicated_sql = f"""(
        FROM parsed_{table.name} WHERE {table.key} IS NOT NULL
        QUALIFY record_id = min(record_id) OVER (PARTITION BY delivery, {table.key}))"""
    changed_columns_sql = ", ".join(
        f"IF(was.{name} IS DISTINCT FROM now.{name}, '{name}', NULL)"
        for name in table.columns[1:]
    )
    return f"""
    SELECT later AS delivery, '{table.name}' AS table_name, {table.key} AS row_key,
           CASE WHEN was.record_id IS NULL THEN 'added' WHEN now.record_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           IF(change = 'changed', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns
    FROM (FROM {deduplicated_sql} JOIN steps ON delivery = earlier) was
    FULL JOIN (FROM {deduplicated_sql} JOIN steps ON delivery = later) now USING (later, {table.key})
    WHERE changed_columns IS DISTINCT FROM ''"""


COMPARE_DELIVERIES_SQL = f"""
WITH {PARSED_ARCHIVE},
steps AS (
    SELECT lag(delivery) OVER (ORDER BY delivery) AS earlier, delivery AS later FROM deliveries
    QUALIFY earlier IS NOT NULL)
{" UNION ALL ".join(map(_changes_sql, TABLES))}"""
