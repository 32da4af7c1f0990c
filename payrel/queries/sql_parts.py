"""SQL fragments shared by the query definitions."""

from payrel.schema import AMOUNT, DATE, ID, TABLES, TEXT, TIME, Table


def pct(numerator: str, denominator: str, places: int = 2) -> str:
    """Build SQL for ``100 * numerator / denominator``, rounded half up with integer arithmetic."""
    scaled = f"((({numerator}) * {10 ** (places + 3)} // nullif({denominator}, 0) + 5) // 10)::BIGINT"
    return f"({scaled} * {10**-places})::DECIMAL({places + 3}, {places})"


FAILURE_COUNT = "count(*) FILTER (status = 'FAILED')"
FAILURE_RATE = pct(FAILURE_COUNT, "count(*)")
REVENUE_LOST_OR_NULL = "(sum(amount) FILTER (status = 'FAILED'))::DECIMAL(22, 2)"
REVENUE_LOST = f"coalesce({REVENUE_LOST_OR_NULL}, 0)"
AFFECTED_USERS = "count(DISTINCT user_id) FILTER (status = 'FAILED')"
MONTH = "date_trunc('month', txn_time)::DATE"
DEVICE = "concat_ws(' ', device_type, os_version)"
IN_SEGMENT = (
    "(bank_name = 'Zorvani Bank' AND device_type = 'Android' AND hour(txn_time) < 3)"
)
IS_LIVE = "(status IN ('SUCCESS', 'FAILED') AND sent_at BETWEEN txn_time AND txn_time + INTERVAL 2 HOUR)"
PAYMENT_COLUMNS = "txn_id, user_id, bank_id, mode_id, device_id, merchant_id, amount, txn_time, status, reason_id"

PAYMENT_VIEW = f"""(
    SELECT *, {DEVICE} AS device, hour(txn_time)::INT AS hour, {MONTH} AS month,
           strftime(txn_time, '%a') AS weekday, (hour(txn_time) // 3 * 3)::INT AS hour_block
    FROM txns JOIN banks USING (bank_id) JOIN payment_modes USING (mode_id)
    JOIN devices USING (device_id))"""

VALIDATED_MESSAGES = """(
    SELECT DISTINCT *, CASE
        WHEN user_id IS NULL OR bank_id IS NULL OR mode_id IS NULL OR device_id IS NULL
          OR merchant_id IS NULL OR amount IS NULL OR txn_time IS NULL OR status IS NULL
        THEN 'required'
        WHEN status NOT IN ('SUCCESS', 'FAILED') THEN 'status'
        WHEN user_id NOT IN (SELECT user_id FROM users)
          OR bank_id NOT IN (SELECT bank_id FROM banks)
          OR mode_id NOT IN (SELECT mode_id FROM payment_modes)
          OR device_id NOT IN (SELECT device_id FROM devices)
          OR merchant_id NOT IN (SELECT merchant_id FROM merchants)
          OR reason_id IS NOT NULL AND reason_id NOT IN (SELECT reason_id FROM failure_reasons)
        THEN 'reference'
        ELSE 'accepted' END AS verdict
    FROM txn_feed)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_CSV_FIELD_TYPES = {
    ID: (r"[+-]?\d+", "BIGINT"),
    AMOUNT: (r"[+-]?\d+(\.\d+)?", "DECIMAL(12, 2)"),
    DATE: (_DATE_PATTERN, "DATE"),
    TIME: (_DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "TIMESTAMP"),
}


def _parse_table_sql(table: Table) -> str:
    record_pattern = "^" + ",".join([_CSV_FIELD_PATTERN] * len(table.fields)) + "$"
    text_exprs, value_exprs = [], []
    for field in table.fields:
        raw_col = f"cells.{field.name}"
        text_col = f"{field.name}_cell"
        text_exprs.append(
            f"""IF({raw_col} LIKE '"%', replace({raw_col}[2:-2], '""', '"'), nullif({raw_col}, '')) {text_col}"""
        )
        if field.data_type == TEXT:
            value_exprs.append(f"{text_col} AS {field.name}")
        else:
            pattern, data_type = _CSV_FIELD_TYPES[field.data_type]
            validated_text = f"IF(regexp_full_match({text_col}, ' *{pattern} *'), trim({text_col}), NULL)"
            value_exprs.append(
                f"TRY_CAST({validated_text} AS {data_type}) AS {field.name}"
            )
    return f"""parsed_{table.name} AS (
        SELECT *, {", ".join(value_exprs)} FROM (
            SELECT *, NOT regexp_matches(record_text, '{record_pattern}') AS malformed, {", ".join(text_exprs)}
            FROM (SELECT *, regexp_extract(record_text, '{record_pattern}', {table.columns}) AS cells
                  FROM archive WHERE table_name = '{table.name}' AND record_no <> 0)))"""


# Defines the CTEs archive, deliveries and parsed_<table> (each field's text and typed value).
PARSED_ARCHIVE = f"""
    archive AS (FROM csv_records UNION ALL BY NAME FROM csv_lookups),
    deliveries AS (SELECT DISTINCT delivery FROM archive),
    {", ".join(map(_parse_table_sql, TABLES))}"""
