"""Register the seven warehouse tables as persistent catalog views that track the latest version.

A catalog cannot alter seven tables atomically, so each table is exposed as a fixed view over a
single view that unions the seven tables of the current version::

    <database>.txns, ...  ->  <database>_versions.current  ->  <database>_versions.txns_<id>, ...

Altering the union view switches all tables at once, and Spark scans only the table being queried.
The backing tables are external and are never altered, so no session's cache can go stale.

Payments have one union branch per month. This lets the database's ``txns_between(since, until)``
list and read only the months in a period, and a merge creates tables only for months it changed.
"""

import hashlib
import posixpath
import re

from pyspark.sql import SparkSession

from payrel.functions.periods import build_period_function_sql
from payrel.schema import TABLES, TXNS, Table
from payrel.sources.folders import HadoopFileSystem
from payrel.sources.store import Version, open_store
from payrel.star import Star

# Warehouse subdirectory with one empty marker file per registered database.
_REGISTERED_CATALOGS = "_catalogs"
_COLUMN_TYPES = {
    field.name: field.data_type for table in TABLES for field in table.fields
}


def publish_catalog(spark: SparkSession, warehouse_path: str, database: str) -> Version:
    """Expose the latest warehouse version, and every later one, as ``<database>.<table>``.

    The views are visible to every session that shares the catalog. This call is idempotent.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"a database is named with letters, digits and underscores: {database!r}"
        )
    version = open_store(spark, warehouse_path)
    _register_version(version, database)
    fs = HadoopFileSystem(spark, version.root)
    marker = f"{version.root}/{_REGISTERED_CATALOGS}/name={database}"
    if not fs.exists(marker):
        fs.create_text(marker, "")
    return version


def update_catalogs(version: Version) -> Version:
    """Point the views of every registered database at the new warehouse version."""
    for marker in HadoopFileSystem(version.spark, version.root).names(
        f"{version.root}/{_REGISTERED_CATALOGS}"
    ):
        _register_version(version, marker.removeprefix("name="))
    return version


def read_catalog(spark: SparkSession, database: str) -> Star:
    """Read the star schema from a database's persistent views."""
    return Star(lambda table: spark.table(f"`{database}`.{table.name}"))


def _register_version(version: Version, database: str) -> None:
    spark = version.spark
    backing_db = f"`{database}_versions`"
    branches = [(TXNS, month) for month in sorted(version.partitions(TXNS.name))]
    branches += [
        (table, None)
        for table in TABLES
        if version.folders(table.name) and table != TXNS
    ]
    for db_name in (f"`{database}`", backing_db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db_name}")
    union_sql = " UNION ALL ".join(
        _union_branch_sql(version, table, month, backing_db)
        for table, month in branches
    )
    ddl_command = (
        "ALTER" if spark.catalog.tableExists(f"{backing_db}.current") else "CREATE"
    )
    view_names = {table: f"`{database}`.{table.name}" for table in TABLES}
    missing_tables = [
        table for table in TABLES if not spark.catalog.tableExists(view_names[table])
    ]
    if ddl_command == "CREATE" and len(missing_tables) < len(TABLES):
        raise FileExistsError(
            f"{database} already has other tables under the star's names"
        )
    spark.sql(f"{ddl_command} VIEW {backing_db}.current AS {union_sql}")
    for table in missing_tables:
        spark.sql(
            f"CREATE VIEW {view_names[table]} AS SELECT {', '.join(table.columns)}"
            f" FROM {backing_db}.current WHERE table_name = '{table.name}'"
        )
    payments_sql = (
        f"(SELECT * FROM {backing_db}.current WHERE table_name = '{TXNS.name}')"
    )
    function_sql = build_period_function_sql(payments_sql, TXNS.columns)
    spark.sql(f"CREATE FUNCTION IF NOT EXISTS `{database}`.{function_sql}")


def _union_branch_sql(
    version: Version, table: Table, month: str | None, backing_db: str
) -> str:
    """Create an external table over a table's files, or one month of them, and return its SELECT.

    The SELECT has the columns of all seven tables, with nulls for those this table lacks.
    """
    stored_table = version.tables[table.name]
    folders = stored_table.folders_of([month]) if month else stored_table.folders
    common_path = posixpath.commonpath(folders)
    relative_paths = ",".join(
        posixpath.relpath(folder, common_path) for folder in folders
    )
    root = HadoopFileSystem(version.spark, version.root).qualified(version.root)
    location = f"{root}/{common_path}" + (
        f"/{{{relative_paths}}}" if len(folders) > 1 else ""
    )
    backing_table = f"{backing_db}.{table.name}_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    version.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {backing_table} ({table.ddl}) USING parquet LOCATION {_sql_string_literal(location)}"
    )
    column_exprs = (
        column if column in table.columns else f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in _COLUMN_TYPES.items()
    )
    discriminator_sql = f"'{table.name}' AS table_name, TRY_CAST({_sql_string_literal(month)} AS DATE) AS month"
    return f"SELECT {discriminator_sql}, {', '.join(column_exprs)} FROM {backing_table}"


def _sql_string_literal(value: str | None) -> str:
    return "NULL" if value is None else "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"
