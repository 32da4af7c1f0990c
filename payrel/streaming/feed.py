"""Streaming source for the gateway feed."""

import re

from pyspark.sql import DataFrame, SparkSession

from payrel.schema import FEED, Table
from payrel.sources.folders import HadoopFileSystem


def read_feed_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    table: Table = FEED,
) -> DataFrame:
    """Stream messages or receipts from a Parquet file or directory, oldest file first."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs = HadoopFileSystem(spark, path)
    if fs.exists(path) and not fs.is_folder(path):
        # The file source only accepts directories and globs, so turn the file name into a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.parquet(path)
