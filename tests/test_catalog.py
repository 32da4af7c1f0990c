"""Test publishing warehouse tables under stable catalog names."""

from unittest import mock

import pytest
from payrel.plans.load import load_deliveries
from payrel.plans.merge import merge_feed
from payrel.schema import FEED, TABLES
from payrel.sources.catalog import publish_catalog
from payrel.sources.warehouse import read_warehouse, write_warehouse
from payrel.workspace import literal_rows
from tests.support import make_star, message, payment, rows

MONTHLY_PAYMENTS = [
    payment(month, time=f"2025-0{month}-01 10:00") for month in (1, 2, 3)
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return write_warehouse(
        make_star(spark, MONTHLY_PAYMENTS), str(tmp_path / "it's a store")
    ).root


def row_counts(session, database):
    subqueries = ", ".join(
        f"(SELECT count(*) FROM {database}.{name})" for name in ("txns", "users")
    )
    return tuple(session.sql(f"SELECT {subqueries}").first())


def test_reloads_are_atomic_across_sessions(spark, warehouse, tmp_path):
    publish_catalog(spark, warehouse, "reloaded")
    reader = spark.newSession()
    for table in TABLES:
        expected_dtypes = [(field.name, field.data_type) for field in table.fields]
        assert reader.table(f"reloaded.{table.name}").dtypes == expected_dtypes
    assert row_counts(reader, "reloaded") == (3, 3)
    assert all(
        "table=banks" in file for file in reader.table("reloaded.banks").inputFiles()
    )

    # Synthetic delivery with a duplicate primary key.
    (tmp_path / "banks.csv").write_text("bank_id,bank_name\n1,One Bank\n1,Other Bank\n")
    assert not load_deliveries(spark, [str(tmp_path)], warehouse)[0].accepted
    original_sql = spark.sql

    def fail_on_alter_view(statement):
        if statement.startswith("ALTER VIEW"):
            raise RuntimeError("stopped by the test")
        return original_sql(statement)

    with mock.patch.object(spark, "sql", fail_on_alter_view), pytest.raises(
        RuntimeError
    ):
        write_warehouse(make_star(spark, MONTHLY_PAYMENTS[:1], users=[]), warehouse)
    assert row_counts(reader, "reloaded") == (3, 3)

    write_warehouse(make_star(spark, [], users=[(1, "Ana", None, None)]), warehouse)
    assert row_counts(reader, "reloaded") == (0, 1)


def test_merge_is_visible_to_range_queries_and_redefines_only_affected_months(
    spark, warehouse
):
    base_version = publish_catalog(spark, warehouse, "monthly")
    reader = spark.newSession()
    reader.sql("USE monthly")
    march_query = (
        "SELECT txn_id FROM txns_between('2025-03-01', '2025-04-01') ORDER BY txn_id"
    )
    assert rows(reader.sql(march_query)) == [(3,)]
    initial_table_count = spark.sql("SHOW TABLES IN monthly_versions").count()

    late_messages = [message(1, "2025-10-01", 9, time="2025-03-20 10:00")]
    merge_feed(
        base_version,
        literal_rows(spark, late_messages, FEED.ddl),
        read_warehouse(base_version),
    )
    assert rows(reader.sql(march_query)) == [(3,), (9,)]
    assert (
        spark.sql("SHOW TABLES IN monthly_versions").count() == initial_table_count + 1
    )


def test_rejects_conflicting_or_unsafe_database_names(spark, warehouse):
    spark.sql("CREATE DATABASE taken")
    spark.sql("CREATE VIEW taken.users AS SELECT 1 AS own")
    with pytest.raises(FileExistsError, match="taken"):
        publish_catalog(spark, warehouse, "taken")
    with pytest.raises(ValueError, match="letters"):
        publish_catalog(spark, warehouse, "a`.`b")
