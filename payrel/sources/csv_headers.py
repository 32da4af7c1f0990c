"""CSV header validation. The first record of a file is always treated as its header.

Headers are collected in the same pass that parses the records and are validated afterwards.
"""

import csv
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, struct

from payrel.operators.joins import broadcast_if_small, shortlist
from payrel.schema import LOOKUPS, Table
from payrel.sources.csv_dialect import LAYOUT
from payrel.sources.csv_records import (
    RecordTransform,
    ScanResult,
    read_first_line,
    scan_records,
)


class HeaderError(ValueError):
    """Raised when a file's header does not match the table schema."""


def expected_header(table: Table) -> str:
    """Return the header line that lists the table's columns in schema order."""
    return ",".join(table.columns)


def scan_by_position(
    spark: SparkSession, paths: Sequence[str], table: Table, transform: RecordTransform
) -> ScanResult:
    """Run ``scan_records`` and check that every header lists the table's columns in order."""
    scan = scan_records(spark, paths, transform)
    for header, file in scan.header_kinds().items():
        if _parse_header(header) != table.columns:
            raise HeaderError(f"the header of {file} is not {expected_header(table)}")
    return scan


def scan_by_name(
    spark: SparkSession,
    paths: Sequence[str],
    table: Table,
    transform: RecordTransform,
    optional_columns: Collection[str] = (),
    extra_columns: Sequence[str] = (),
) -> ScanResult:
    """Run ``scan_records`` with a per-file ``layout`` of the table's columns and ``extra_columns``.

    Each table column not in ``optional_columns`` must appear exactly once in every header. The
    first pass assumes one layout for all files; they are rescanned only if a header differs.
    """

    def build_layout(header: str) -> Column:
        names = _parse_header(header)
        positions = [
            names.index(name) if name in names else -1
            for name in (*table.columns, *extra_columns)
        ]
        return struct(
            lit(",".join(names)).alias("names"),
            lit(len(names)).alias("width"),
            lit(positions).alias("places"),
        )

    # Rescanning a lookup table costs no more than reading its first line up front.
    assumed_header = (
        expected_header(table)
        if table in LOOKUPS
        else read_first_line(spark, paths) or ""
    )
    scan = scan_records(
        spark,
        paths,
        lambda df: transform(df.withColumn(LAYOUT, build_layout(assumed_header))),
    )
    distinct_headers = scan.header_kinds()
    for header, file in distinct_headers.items():
        required_columns = sorted(set(table.columns).difference(optional_columns))
        if invalid_columns := [
            name for name in required_columns if _parse_header(header).count(name) != 1
        ]:
            raise HeaderError(
                f"the header of {file} must name exactly once: {', '.join(invalid_columns)}"
            )
    if distinct_headers.keys() <= {assumed_header}:
        return scan

    layouts = create_map(
        *(
            item
            for header in distinct_headers
            for item in (lit(header), build_layout(header))
        )
    )
    headers_df = broadcast_if_small(shortlist(scan.headers))

    def transform_with_file_layout(df: DataFrame) -> DataFrame:
        joined_df = df.join(headers_df, "file_name", "left")
        return transform(
            joined_df.withColumn(LAYOUT, layouts[col("header")]).drop("header")
        )

    return scan_records(spark, paths, transform_with_file_layout)


def _parse_header(line: str) -> list[str]:
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return []
