"""The eleven diagnostic analyses, as individual queries and as a combined report."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from payrel.operators import analysis
from payrel.plans import report, script
from payrel.plans.write_up import build_write_up
from payrel.queries.sql_parts import (
    FAILURE_COUNT,
    IN_SEGMENT,
    REVENUE_LOST_OR_NULL,
    MONTH,
    FAILURE_RATE,
    pct,
)
from payrel.sources.parquet import read_star
from payrel.workspace import scratch_folder

SCRIPT_RUNS = {
    "default": {
        "minimum": analysis.MIN_TXNS,
        "top": analysis.TOP_N,
        "suspect": "Zorvani Bank",
    },
    "custom": {"minimum": 200, "top": 5, "suspect": "Kelmira Bank"},
}


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payment count, share and total amount for each status."""
    return analysis.status_summary(read_star(spark, folder))


STATUS_SUMMARY_SQL = f"""
SELECT status, count(*) AS txns, {pct("count(*)", "sum(count(*)) OVER ()")} AS pct_of_total,
       sum(amount)::DECIMAL(22, 2) AS total_amount
FROM txns GROUP BY status"""


def failure_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure rate and lost revenue by bank."""
    return analysis.failure_by_bank(read_star(spark, folder))


FAILURE_BY_BANK_SQL = f"""
SELECT bank_name, count(*) AS total_txns, {FAILURE_COUNT} AS failed_txns, {FAILURE_RATE} AS failure_rate_pct,
       {REVENUE_LOST_OR_NULL} AS revenue_lost
FROM txns JOIN banks USING (bank_id) GROUP BY ALL"""


def failure_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure rate by payment mode."""
    return analysis.failure_by_mode(read_star(spark, folder))


FAILURE_BY_MODE_SQL = f"""
SELECT mode_name, count(*) AS total_txns, {FAILURE_RATE} AS failure_rate_pct
FROM txns JOIN payment_modes USING (mode_id) GROUP BY ALL"""


def failure_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure rate by device type and OS version."""
    return analysis.failure_by_device(read_star(spark, folder))


FAILURE_BY_DEVICE_SQL = f"""
SELECT device_type, os_version, count(*) AS total_txns, {FAILURE_RATE} AS failure_rate_pct
FROM txns JOIN devices USING (device_id) GROUP BY ALL"""


def failure_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure rate by hour of day."""
    return analysis.failure_by_hour(read_star(spark, folder))


FAILURE_BY_HOUR_SQL = f"""
SELECT hour(txn_time)::INT AS hour_of_day, count(*) AS total_txns, {FAILURE_RATE} AS failure_rate_pct
FROM txns GROUP BY ALL"""


def failure_by_hour_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure rate by hour of day and day of week."""
    return analysis.failure_by_hour_weekday(read_star(spark, folder))


FAILURE_BY_HOUR_WEEKDAY_SQL = f"""
SELECT hour(txn_time)::INT AS hour_of_day, strftime(txn_time, '%a') AS weekday,
       {FAILURE_RATE} AS failure_rate_pct
FROM txns GROUP BY ALL"""


def worst_bank_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten bank/mode pairs by failure rate among those with over 50 payments."""
    return analysis.worst_bank_mode(read_star(spark, folder))


WORST_BANK_MODE_SQL = f"""
SELECT bank_name, mode_name, count(*) AS total_txns, {FAILURE_RATE} AS failure_rate_pct
FROM txns JOIN banks USING (bank_id) JOIN payment_modes USING (mode_id)
GROUP BY ALL HAVING total_txns > 50 ORDER BY 4 DESC, 1, 2 LIMIT 10"""


def worst_bank_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten bank/device pairs by failure rate among those with over 50 payments."""
    return analysis.worst_bank_device(read_star(spark, folder))


WORST_BANK_DEVICE_SQL = f"""
SELECT bank_name, device_type, os_version, count(*) AS total_txns, {FAILURE_RATE} AS failure_rate_pct
FROM txns JOIN banks USING (bank_id) JOIN devices USING (device_id)
GROUP BY ALL HAVING total_txns > 50 ORDER BY 5 DESC, 1, 2, 3 NULLS LAST LIMIT 10"""


def segment_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the suspect segment's failure rate and lost revenue with all other payments."""
    return analysis.segment_vs_rest(read_star(spark, folder))


SEGMENT_VS_REST_SQL = f"""
SELECT IF({IN_SEGMENT}, 'Zorvani + Android + 12-3am', 'Everything else') AS segment,
       count(*) AS total_txns, {FAILURE_RATE} AS failure_rate_pct, {REVENUE_LOST_OR_NULL} AS revenue_lost
FROM txns JOIN banks USING (bank_id) JOIN devices USING (device_id) GROUP BY ALL"""


def monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly failure rate and its month-over-month change."""
    return analysis.monthly_change(read_star(spark, folder))


MONTHLY_CHANGE_SQL = f"""
SELECT *, lag(failure_rate_pct) OVER (ORDER BY month) AS prev_month_pct,
       (failure_rate_pct - prev_month_pct)::DECIMAL(5, 2) AS change_pct_pts
FROM (SELECT {MONTH} AS month, count(*) AS total_txns, {FAILURE_RATE} AS failure_rate_pct
      FROM txns GROUP BY ALL)"""


def reason_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of failures by reason."""
    return analysis.reason_share(read_star(spark, folder))


REASON_SHARE_SQL = f"""
SELECT reason_text, count(*) AS occurrences,
       {pct("count(*)", "sum(count(*)) OVER ()")} AS pct_of_failures
FROM txns JOIN failure_reasons USING (reason_id) WHERE status = 'FAILED' GROUP BY reason_text"""


def analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all eleven analyses from one scan of the payments and union them into one table."""
    published = report.publish_analyses(
        read_star(spark, folder), scratch_folder(spark, "report")
    )
    return report.stack_results(
        {name: published.read(name) for name in report.SECTIONS}
    )


ANALYSIS_REPORT_SQL = f"""
SELECT 'status_summary' AS analysis, status AS key1, NULL AS key2, NULL AS key3,
       txns AS row_count, pct_of_total AS pct, total_amount AS amount
FROM ({STATUS_SUMMARY_SQL})
UNION ALL
SELECT 'failure_by_bank', bank_name, NULL, NULL, total_txns, failure_rate_pct, revenue_lost
FROM ({FAILURE_BY_BANK_SQL})
UNION ALL
SELECT 'failure_by_mode', mode_name, NULL, NULL, total_txns, failure_rate_pct, NULL
FROM ({FAILURE_BY_MODE_SQL})
UNION ALL
SELECT 'failure_by_device', device_type, os_version, NULL, total_txns, failure_rate_pct, NULL
FROM ({FAILURE_BY_DEVICE_SQL})
UNION ALL
SELECT 'failure_by_hour', hour_of_day::TEXT, NULL, NULL, total_txns, failure_rate_pct, NULL
FROM ({FAILURE_BY_HOUR_SQL})
UNION ALL
SELECT 'failure_by_hour_weekday', hour_of_day::TEXT, weekday, NULL, NULL, failure_rate_pct, NULL
FROM ({FAILURE_BY_HOUR_WEEKDAY_SQL})
UNION ALL
SELECT 'worst_bank_mode', bank_name, mode_name, NULL, total_txns, failure_rate_pct, NULL
FROM ({WORST_BANK_MODE_SQL})
UNION ALL
SELECT 'worst_bank_device', bank_name, device_type, os_version, total_txns, failure_rate_pct, NULL
FROM ({WORST_BANK_DEVICE_SQL})
UNION ALL
SELECT 'segment_vs_rest', segment, NULL, NULL, total_txns, failure_rate_pct, revenue_lost
FROM ({SEGMENT_VS_REST_SQL})
UNION ALL
SELECT 'monthly_change', month::TEXT, NULL, NULL, total_txns, failure_rate_pct, NULL
FROM ({MONTHLY_CHANGE_SQL})
UNION ALL
SELECT 'reason_share', reason_text, NULL, NULL, occurrences, pct_of_failures, NULL
FROM ({REASON_SHARE_SQL})"""


def run_sql_script(spark: SparkSession, folder: str) -> DataFrame:
    """Run the SQL script of all eleven analyses with two parameter sets and union the results."""
    star = read_star(spark, folder)
    sql_script = script.analyses_script()

    def run_analyses(run_name: str) -> DataFrame:
        target = scratch_folder(spark, "script")
        published = script.run_script(star, sql_script, target, SCRIPT_RUNS[run_name])
        results = {table: published.read(table) for table in published.tables}
        return report.stack_results(results).selectExpr(f"'{run_name}' AS run", "*")

    return reduce(DataFrame.union, map(run_analyses, SCRIPT_RUNS))


_CUSTOM_REPORT = (
    ANALYSIS_REPORT_SQL.replace("total_txns > 50", "total_txns > 200")
    .replace("LIMIT 10", "LIMIT 5")
    .replace("Zorvani", "Kelmira")
)
RUN_SQL_SCRIPT_SQL = f"""
SELECT 'default' AS run, * FROM ({ANALYSIS_REPORT_SQL})
UNION ALL SELECT 'custom', * FROM ({_CUSTOM_REPORT})"""


def findings_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main findings as sentences, ready to paste into a write-up."""
    return build_write_up(read_star(spark, folder))
