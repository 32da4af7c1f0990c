"""Utilities for persisting intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrel.sources.folders import HadoopFileSystem

MAX_SMALL_ROWS = 100_000
_MAX_CONCURRENT_JOBS = 8

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shuffle_parallelism(spark: SparkSession) -> int:
    """Estimate the number of tasks in a post-shuffle stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="payrel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage, kept by default until the application exits."""
    folder = f"{shared_folder(spark)}/payrel-{purpose}-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, folder).make_temporary(folder)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders created in this context and delete them on exit."""
    created_folders: list[str] = []
    try:
        with scratch_step(spark, created_folders):
            yield
    finally:
        _remove_temp_folders(spark, created_folders)


@contextmanager
def scratch_step(spark: SparkSession, held: list[str]) -> Iterator[None]:
    """Track the scratch folders created in one loop iteration.

    On exit, delete the previous iteration's folders, listed in ``held``, and update the list
    in place with the new ones.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        _remove_temp_folders(spark, held)
        held[:] = created_folders


def _remove_temp_folders(spark: SparkSession, folders: Iterable[str]) -> None:
    for folder in folders:
        HadoopFileSystem(spark, folder).remove_temporary(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame like ``checkpoint``, but by writing Parquet and reading it back.

    This enables downstream column pruning and lets Spark choose join strategies based on the
    actual data size.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'stage')}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def collect_small(df: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a lookup table. Raise if it exceeds ``MAX_SMALL_ROWS``."""
    rows = df.limit(MAX_SMALL_ROWS + 1).collect()
    if len(rows) > MAX_SMALL_ROWS:
        raise ValueError(f"expected at most {MAX_SMALL_ROWS:,} {description}")
    return rows


def literal_rows(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker to read."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so small jobs do not leave executors idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
