"""The CSV dialect for deliveries and exports, implemented as Spark expressions on record text.

Cells are comma-separated and may be enclosed in double quotes, inside which a quote is escaped by
doubling it. An unquoted empty cell is null and a quoted one is an empty string. Strings are never
trimmed.

Spark's built-in CSV parser is too permissive for validation: it repairs malformed quoting and reads
``1,000.50`` as a number. This module splits and casts cells itself so that every error is flagged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from payrel.schema import AMOUNT, DATE, ID, TEXT, TIME, Field, Table

# All quantifiers are possessive to avoid backtracking, and recursion on very long cells.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
CELL = rf'(?:"{QUOTED_TEXT}"|[^",\n]*+)'
CELLS = rf"{CELL}(?:,{CELL})*+"

WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

MALFORMED = "malformed"
# Struct of a header's column ``names``, its column count (``width``) and the position of each
# table column in it (``places``).
LAYOUT = "layout"

# Required format of a typed cell, ignoring surrounding spaces. The cast then checks its range.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    ID: "[+-]?[0-9]++",
    AMOUNT: r"[+-]?[0-9]++(?:\.[0-9]++)?",
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def typed_fields(table: Table) -> list[Field]:
    """Return the non-string fields, which can fail type validation."""
    return [field for field in table.fields if field.data_type != TEXT]


def misfit_flag(field: Field) -> str:
    """Return the name of the column that flags a type validation failure in ``field``."""
    return f"{field.name}_misfit"


def count_invalid_cells(table: Table) -> Column:
    """Count the cells in a parsed record that failed type validation."""
    return expr(
        " + ".join(f"int({misfit_flag(field)})" for field in typed_fields(table))
    )


def parse_records(records_df: DataFrame, table: Table) -> DataFrame:
    """Parse ``record_text``, adding the table's typed columns and their error flags.

    ``malformed`` flags invalid quoting or a wrong cell count; all parsed columns are then null.
    A cell that fails type validation is null and has its ``misfit_flag`` set. Cells map to columns
    in schema order, or by the ``layout`` column if present.
    """
    split_sql = rf"""
        CASE WHEN NOT contains(record_text, '"') THEN split(record_text, ',')
             WHEN record_text RLIKE r'\A{CELLS}\z'
             THEN regexp_extract_all(concat(',', record_text), r',({CELL})')
        END"""
    input_columns = records_df.columns
    column_count, positions = len(table.fields), range(len(table.fields))
    if LAYOUT in input_columns:
        column_count, positions = f"{LAYOUT}.width", [
            f"{LAYOUT}.places[{position}]" for position in positions
        ]
    # Exploding a single value keeps Catalyst from repeating the split in every downstream filter.
    cells_df = records_df.selectExpr(
        "*", f"explode(array({split_sql})) AS cells"
    ).selectExpr("*", f"NOT (array_size(cells) <=> {column_count}) AS {MALFORMED}")
    unquoted_df = cells_df.selectExpr(
        *input_columns,
        MALFORMED,
        *(
            f"{_unquote_sql(position)} AS {name}_text"
            for position, name in zip(positions, table.columns)
        ),
    )
    return unquoted_df.selectExpr(
        "*", *(f"{_cast_sql(field)} AS {field.name}" for field in table.fields)
    ).selectExpr(
        *input_columns,
        *table.columns,
        MALFORMED,
        *(
            f"{field.name}_text IS NOT NULL AND {field.name} IS NULL AS {misfit_flag(field)}"
            for field in typed_fields(table)
        ),
    )


def _unquote_sql(position: int | str) -> str:
    cell = f"get(cells, {position})"
    return f"""
        CASE WHEN {MALFORMED} OR {cell} = '' THEN NULL
             WHEN startswith({cell}, '"')
             THEN replace(substring({cell}, 2, length({cell}) - 2), '""', '"')
             ELSE {cell}
        END"""


def _cast_sql(field: Field) -> str:
    text_column = f"{field.name}_text"
    if field.data_type == TEXT:
        return text_column
    matches_pattern = (
        rf"{text_column} RLIKE r'\A *+{_TYPE_PATTERNS[field.data_type]} *+\z'"
    )
    return f"IF({matches_pattern}, try_cast({text_column} AS {field.data_type}), NULL)"
