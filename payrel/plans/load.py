"""Full refresh of the warehouse from CSV deliveries, each loaded atomically."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Row, SparkSession

from payrel.operators.integrity import ALL_RECORDS, RULES, count_violations
from payrel.schema import TABLES
from payrel.sources.csv_files import parse_csv_table, table_files
from payrel.sources.csv_headers import HeaderError
from payrel.sources.store import Version, open_store
from payrel.sources.warehouse import write_warehouse
from payrel.star import Star
from payrel.workspace import scratch_scope, run_concurrently


@dataclass(frozen=True)
class LoadResult:
    """The outcome of one load attempt. ``live`` is the version that readers see afterwards."""

    source: str
    records: dict[str, int]
    violations: list[Row]
    live: Version
    bad_header: str | None = None

    @property
    def accepted(self) -> bool:
        return not self.violations and not self.bad_header


def load_deliveries(
    spark: SparkSession, sources: Sequence[str], warehouse: str
) -> list[LoadResult]:
    """Overwrite the seven tables with each delivery that passes all validation rules.

    Deliveries are validated concurrently and published in the given order. A rejected delivery
    leaves the warehouse unchanged.
    """
    results = []
    with scratch_scope(spark):
        outcomes = run_concurrently(
            spark, lambda source: _validate_delivery(spark, source), sources
        )
        for source, outcome in zip(sources, outcomes, strict=True):
            if isinstance(outcome, HeaderError):
                live_version = open_store(spark, warehouse)
                results.append(LoadResult(source, {}, [], live_version, str(outcome)))
                continue
            star, record_counts, violations = outcome
            if not violations:
                write_warehouse(star, warehouse, source=source)
            results.append(
                LoadResult(
                    source, record_counts, violations, open_store(spark, warehouse)
                )
            )
    return results


def _validate_delivery(
    spark: SparkSession, source: str
) -> tuple[Star, dict[str, int], list[Row]] | HeaderError:
    """Return a delivery's typed tables, record counts and rule violations, or its header error.

    The CSV files are read once and staged in scratch tables, so validation and the final write
    read only the columns they need.
    """
    if not any(table_files(spark, source, table) for table in TABLES):
        raise FileNotFoundError(f"no CSV files of any table in {source}")
    try:
        dfs = run_concurrently(
            spark, lambda table: parse_csv_table(spark, source, table), TABLES
        )
    except HeaderError as error:
        return error
    parsed = Star(lambda table: dfs[TABLES.index(table)])
    counts = count_violations(parsed, [*RULES, ALL_RECORDS]).collect()
    record_counts = {
        row.table_name: row.violations for row in counts if row.rule == ALL_RECORDS
    }
    violations = [row for row in counts if row.violations and row.rule != ALL_RECORDS]
    typed = Star(lambda table: parsed[table].selectExpr(*table.columns))
    return typed, record_counts, sorted(violations)
