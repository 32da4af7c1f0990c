"""Extract records from CSV files of any size in a single read with minimal shuffling.

A record is validly quoted text up to a line ending, and may span multiple lines. A line with
malformed quoting is a record on its own, so an unmatched quote never corrupts adjacent records.

Each task extracts the records within its input split and summarizes the split's quote state. A
prefix scan over each file's summaries then resolves the few lines left unresolved (``loose``) at
split boundaries. The result is therefore independent of where a file is split.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import (
    Column,
    DataFrame,
    Observation,
    Row,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    isnull,
    last,
    left,
    length,
    lit,
    sort_array,
    struct,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from payrel.operators.joins import broadcast_if_small, shortlist
from payrel.sources.csv_dialect import CELL, CELLS, QUOTED_TEXT
from payrel.sources.csv_splits import CLOSES, IS_MARK, OPENS, PIECE, cut_splits
from payrel.workspace import collect_small, stage_to_parquet

# Maximum size of a multiline record. A quote not closed within this limit is treated as unmatched.
MAX_RECORD_BYTES = 16 * 2**20
# Null for data records. On other scan rows it holds a header, unresolved line or split summary.
BOUNDARY = "edge"

_STAYS_IN_QUOTES = rf'\A{QUOTED_TEXT}(?:",(?:{CELL},)*+"{QUOTED_TEXT})?+\z'
_OPENS_QUOTES = rf'\A(?:{CELL},)*+"{QUOTED_TEXT}\z'
_CLOSES_QUOTES = rf'\A{QUOTED_TEXT}"(?:,{CELL})*+\r?\z'
_SPLIT_KEYS = ["file_name", "split"]

RecordTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ScanResult:
    """A scan's materialized output (``stored``) and its min and max headers (``outer_headers``)."""

    stored: DataFrame
    outer_headers: list[Row]

    @property
    def rows(self) -> DataFrame:
        """The transformed records, excluding each file's header."""
        return self.stored.where(isnull(BOUNDARY)).drop(BOUNDARY)

    @property
    def headers(self) -> DataFrame:
        """One row per ``file_name``, with the file's first record as ``header``."""
        headers_df = _select_boundaries(self.stored).where(
            "loose IS NULL AND summary IS NULL"
        )
        return headers_df.select(
            "file_name", _strip_carriage_return(col("text")).alias("header")
        )

    def header_kinds(self) -> dict[str, str]:
        """Map each distinct header to one file that has it."""
        distinct_headers = dict(self.outer_headers)
        if len(distinct_headers) > 1:
            by_header_df = self.headers.groupBy("header").agg(F.min("file_name"))
            return dict(collect_small(by_header_df, "different headers"))
        return distinct_headers

    def with_record_no(self, df: DataFrame) -> DataFrame:
        """Replace ``split`` and ``line`` with ``record_no``, the file's zero-based line number."""
        joined_df = df.join(_split_states(_select_boundaries(self.stored)), _SPLIT_KEYS)
        record_no = expr("lines_before + line AS record_no")
        return joined_df.select(*df.columns, record_no).drop("split", "line")


def scan_records(
    spark: SparkSession, paths: Sequence[str], transform: RecordTransform
) -> ScanResult:
    """Read records from files or directories and materialize only the output of ``transform``.

    The transform receives ``record_text``, the ``file_name``, ``split`` and ``line`` where the
    record starts, and ``edge``. It must emit each non-null ``edge`` exactly once, for example as a
    grouping key. It may be applied to the records in two batches, whose results are then unioned.
    """
    text = col("value")
    quote_flags = when(
        text.contains('"') & ~text.rlike(_STAYS_IN_QUOTES),
        IS_MARK
        + text.rlike(_OPENS_QUOTES).cast("int") * OPENS
        + text.rlike(_CLOSES_QUOTES).cast("int") * CLOSES,
    )
    lines_df = _read_lines(spark, paths).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        text.cast("binary").alias("text"),
        quote_flags.otherwise(0).cast("byte").alias("mark"),
    )
    parse_splits = partial(cut_splits, record_bytes=MAX_RECORD_BYTES)
    scan, has_unresolved_lines = _materialize_scan(
        lines_df.mapInArrow(parse_splits, from_arrow_schema(PIECE)), transform
    )
    if not has_unresolved_lines:
        return scan
    boundary_scan, _ = _materialize_scan(
        _reassemble_records(_select_boundaries(scan.stored)), transform
    )
    return ScanResult(
        scan.stored.union(boundary_scan.stored),
        scan.outer_headers + boundary_scan.outer_headers,
    )


def read_first_line(spark: SparkSession, paths: Sequence[str]) -> str | None:
    """Return the first line of one of the files, reading only the start of that file."""
    for (line,) in (
        _read_lines(spark, paths).where("_metadata.file_block_start = 0").take(1)
    ):
        return line.removesuffix("\r")
    return None


def serialize_record(record: Column) -> Column:
    """Serialize a record's text so that it reads back from a file as exactly one record.

    Malformed quoting gets a marker prefix so that it cannot pair with a quote on another line.
    """
    has_special_chars = record.contains('"') | record.contains("\n")
    marked_record = concat(lit('?"?'), translate(record, "\n", " "))
    return when(
        has_special_chars & ~record.rlike(rf"\A{CELLS}\z"), marked_record
    ).otherwise(record)


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)


def _strip_carriage_return(text: Column) -> Column:
    text = text.cast("string")
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _select_boundaries(staged_df: DataFrame) -> DataFrame:
    return staged_df.where(col(BOUNDARY)["split"].isNotNull()).select(f"{BOUNDARY}.*")


def _materialize_scan(
    fragments_df: DataFrame, transform: RecordTransform
) -> tuple[ScanResult, bool]:
    """Transform and stage the records, observing headers and unresolved lines in the same job."""
    is_complete = expr("loose IS NULL AND summary IS NULL")
    is_header = is_complete & expr("split = 0 AND line = 0")
    text = _strip_carriage_return(col("text"))
    header = when(is_header, struct(text, "file_name"))
    observation = Observation()
    observed_df = fragments_df.observe(
        observation,
        count("loose").alias("loose"),
        array_compact(array(F.min(header), F.max(header))).alias("headers"),
    )
    records_df = observed_df.select(
        *_SPLIT_KEYS,
        "line",
        when(is_complete & ~is_header, text).alias("record_text"),
        when(~is_complete | is_header, struct("*")).alias(BOUNDARY),
    )
    staged_df = stage_to_parquet(transform(records_df))
    try:
        metrics = observation.get
    except Py4JJavaError:
        # Spark drops the observation when it eliminates an empty stage.
        if not staged_df.isEmpty():
            raise
        return ScanResult(staged_df, []), False
    return ScanResult(staged_df, metrics["headers"]), metrics["loose"] > 0


def _split_states(boundaries_df: DataFrame) -> DataFrame:
    """Return each split's summary, its file offsets, and whether it starts and ends mid-record."""

    def build_preceding_window(order: Column) -> WindowSpec:
        file_window = Window.partitionBy("file_name").orderBy(order)
        return file_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_nearest_value(value_sql: str, window: WindowSpec) -> Column:
        """Return the nearest non-null value in the window, skipping splits with no quote markers."""
        return last(expr(f"IF(marks > 0, {value_sql}, NULL)"), ignorenulls=True).over(
            window
        )

    preceding = build_preceding_window(asc("split"))
    following = build_preceding_window(desc("split"))
    count_columns = ("lines", "bytes", "marks")
    open_quote_offset = get_nearest_value(
        "struct(bytes_before + opened_at AS place)", preceding
    )["place"]
    can_continue_record = (
        expr("bytes_before + closed_at") - open_quote_offset <= MAX_RECORD_BYTES
    )
    chain_start = """CASE WHEN linked < marks THEN marks_before + marks - 1
                          WHEN NOT bridged THEN marks_before END"""
    has_odd_parity = (
        col("marks_before") - get_nearest_value(chain_start, preceding)
    ) % 2 == 1
    states_df = (
        boundaries_df.where("summary IS NOT NULL")
        .select(*_SPLIT_KEYS, "summary.*")
        .withColumns(
            {
                f"{name}_before": zeroifnull(F.sum(name).over(preceding))
                for name in count_columns
            }
        )
        .withColumn("bridged", can_continue_record.eqNullSafe(True))
        .withColumn("starts_inside", col("bridged") & has_odd_parity)
        .withColumn(
            "ends_inside",
            get_nearest_value("starts_inside", following).eqNullSafe(True),
        )
    )
    return broadcast_if_small(shortlist(states_df))


def _reassemble_records(boundaries_df: DataFrame) -> DataFrame:
    """Reassemble unresolved lines into records, shuffling only the lines of multiline records."""

    def inside_record_sql(gap: str) -> str:
        """Build SQL testing if the text after ``gap`` quote markers of a split is mid-record."""
        return f"IF({gap} = marks, ends_inside, {gap} < linked AND starts_inside = ({gap} % 2 = 0))"

    record_id_sql = f"""marks_before + CASE
        WHEN {inside_record_sql("loose.gap")} THEN loose.gap
        WHEN loose.is_mark AND {inside_record_sql("(loose.gap + 1)")} THEN loose.gap + 1 END AS record"""
    lines_df = (
        boundaries_df.where("loose IS NOT NULL")
        .join(_split_states(boundaries_df), _SPLIT_KEYS)
        .selectExpr(*_SPLIT_KEYS, "line", "string(text) AS text", record_id_sql)
    )
    multiline_df = (
        lines_df.where("record IS NOT NULL")
        .groupBy("file_name", "record")
        .agg(sort_array(collect_list(struct("split", "line", "text"))).alias("lines"))
        .selectExpr(
            "file_name",
            "lines[0].split",
            "lines[0].line",
            r"array_join(lines.text, '\n')",
        )
    )
    records_df = lines_df.where("record IS NULL").drop("record").union(multiline_df)
    null_columns = (
        lit(None).cast(boundaries_df.schema[name].dataType)
        for name in ("loose", "summary")
    )
    return records_df.select(
        *_SPLIT_KEYS, "line", col("text").cast("binary"), *null_columns
    ).toDF(*PIECE.names)
