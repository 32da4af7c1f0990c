"""Helpers for building small test tables and comparing results. All data is synthetic."""

import datetime as dt
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from payrel.schema import (
    AMOUNT,
    ARRIVALS,
    DATE,
    FEED,
    ID,
    ROW_ID,
    SAVED_ROUTES,
    TABLES,
    TEXT,
    TIME,
)
from payrel.sources.store import Draft, Version
from payrel.star import Star
from payrel.workspace import literal_rows

_ARROW_TYPES = {
    ID: pa.int64(),
    TEXT: pa.string(),
    AMOUNT: pa.decimal128(12, 2),
    DATE: pa.date32(),
    TIME: pa.timestamp("us"),
}
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.int64(),
        "delivery": pa.int32(),
        "table_name": pa.string(),
        "file_name": pa.string(),
        "record_no": pa.int64(),
        "record_text": pa.string(),
    }
)
SCHEMAS = {
    table.name: pa.schema(
        {field.name: _ARROW_TYPES[field.data_type] for field in table.fields}
    )
    for table in (*TABLES, FEED, ARRIVALS, SAVED_ROUTES)
} | {"csv_records": _RECORD_SCHEMA, "csv_lookups": _RECORD_SCHEMA}
_LAKE_SCHEMAS = {name: SCHEMAS[name] for name in ("txns", "users", "merchants")}
_LAKE_SCHEMAS["lookups"] = pa.schema(
    {"entry_id": pa.int64()}
    | dict.fromkeys(["label", "os_version", "table_name"], pa.string())
)
SCHEMAS |= {
    f"lake_{name}": pa.schema([(ROW_ID, pa.int64()), *schema])
    for name, schema in _LAKE_SCHEMAS.items()
}

DIMENSION_ROWS = {
    "users": [
        (1, "Ana", "Dovkot", dt.date(2024, 1, 1)),
        (2, "Bo", None, None),
        (3, "", "", None),
    ],
    "merchants": [(1, "Orv Stores", "Fuel"), (2, "Pim, Kes & Co", None)],
    "banks": [
        (1, "Velmora Bank"),
        (2, "Kelmira Bank"),
        (3, "Zorvani Bank"),
        (4, "Idle Bank"),
    ],
    "payment_modes": [
        (1, "Instant"),
        (2, "Credit"),
        (3, "Debit"),
        (4, "Portal"),
        (5, "Prepaid"),
    ],
    "devices": [
        (1, "Android", "15"),
        (2, "Android", "8"),
        (3, "iOS", "18"),
        (4, "Web", None),
    ],
    "failure_reasons": [(1, "Funds short"), (2, "Issuer timeout"), (3, "Link dropped")],
}


def parse_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def payment(
    txn_id,
    status="SUCCESS",
    time="2025-01-06 12:00:00",
    amount="10.00",
    *,
    user=1,
    bank=1,
    mode=1,
    device=1,
    merchant=1,
    reason=None,
) -> tuple:
    amount = None if amount is None else Decimal(amount)
    return (
        txn_id,
        user,
        bank,
        mode,
        device,
        merchant,
        amount,
        parse_timestamp(time),
        status,
        reason,
    )


def message(message_id: int, sent_at: str, *args, **kwargs) -> tuple:
    return message_id, parse_timestamp(sent_at), *payment(*args, **kwargs)


def make_star(
    spark: SparkSession, txns: Sequence[tuple], **overrides: Sequence[tuple]
) -> Star:
    """Build a star schema from ``txns`` and ``DIMENSION_ROWS``, with optional table overrides."""
    tables = DIMENSION_ROWS | overrides | {"txns": txns}
    return Star(lambda table: literal_rows(spark, tables[table.name], table.ddl))


def write_rows(path: Path, table_name: str, data: Sequence[tuple]) -> None:
    schema = SCHEMAS[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write one Parquet file per schema. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(folder: str, sql: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def format_rows(df: DataFrame) -> list[str]:
    """Format each row as a ' | '-delimited string, preserving row order."""
    return [" | ".join(map(str, row)) for row in rows(df)]


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, allowing a small tolerance for floats only."""

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    pairs = zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    )
    for row, expected_row in pairs:
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at_publish(attempt: int = 1, afterwards: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the n-th publish and assert that the job raises."""
    original_publish = Draft.publish
    attempts = count(1)

    def publish_or_fail(draft: Draft, **metadata: object) -> Version:
        if next(attempts) != attempt:
            return original_publish(draft, **metadata)
        if afterwards:
            original_publish(draft, **metadata)
        raise RuntimeError("stopped by the test")

    with (
        mock.patch.object(Draft, "publish", publish_or_fail),
        pytest.raises(
            (RuntimeError, StreamingQueryException), match="stopped by the test"
        ),
    ):
        yield


def rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return its input record count from Spark's stage metrics."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, job))


def bytes_shuffled(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return its total shuffle write size in bytes."""
    return sum(stage.shuffleWriteBytes() for stage in _collect_stages(spark, job))


def rows_shuffled(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return its total shuffle write record count."""
    return sum(stage.shuffleWriteRecords() for stage in _collect_stages(spark, job))


def max_rows_broadcast(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the largest broadcast row count Spark reports for its Parquet writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    original_write = DataFrameWriter.parquet
    row_counts = [0]

    def write_and_measure(*args: object, **kwargs: object) -> None:
        original_write(*args, **kwargs)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        execution_id = status_store.executionsList().last().executionId()
        nodes = status_store.planGraph(execution_id).allNodes()
        metrics = status_store.executionMetrics(execution_id).mkString(";")
        for node in map(nodes.apply, range(nodes.size())):
            if node.name() == "BroadcastExchange":
                metric_id = re.search(
                    r"number of output rows,(\d+)", node.metrics().toString()
                )[1]
                matches = re.findall(rf"\b{metric_id} -> ([\d,]+)", metrics)
                row_counts.extend(int(number.replace(",", "")) for number in matches)

    with mock.patch.object(DataFrameWriter, "parquet", write_and_measure):
        job()
    return max(row_counts)


def _collect_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    job()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    tracked_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    return [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in tracked_ids
    ]
