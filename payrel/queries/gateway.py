"""Batch queries that apply the gateway feed to the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from payrel.operators import feed
from payrel.plans import history, merge, rollup
from payrel.plans.report import publish_analyses
from payrel.plans.report_changes import diff_reports
from payrel.queries.diagnostics import ANALYSIS_REPORT_SQL
from payrel.queries.sql_parts import (
    FAILURE_COUNT,
    IS_LIVE,
    VALIDATED_MESSAGES,
    REVENUE_LOST,
    MONTH,
    PAYMENT_COLUMNS,
    FAILURE_RATE,
    pct,
)
from payrel.schema import ARRIVALS
from payrel.sources.parquet import read_feed, read_star, read_table
from payrel.sources.warehouse import write_payments
from payrel.workspace import scratch_folder

_LAST_WORD = (
    "row_number() OVER (PARTITION BY txn_id ORDER BY sent_at DESC, message_id DESC) = 1"
)


def merge_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into a stored copy of the payments and return them with their origin."""
    star = read_star(spark, folder)
    stored_payments = write_payments(star.txns, scratch_folder(spark, "payments"))
    return merge.read_merged_payments(
        merge.merge_feed(stored_payments, read_feed(spark, folder), star)
    )


MERGE_FEED_SQL = f"""
WITH winners AS (
    SELECT {PAYMENT_COLUMNS} FROM {VALIDATED_MESSAGES} WHERE verdict = 'accepted' QUALIFY {_LAST_WORD})
SELECT {PAYMENT_COLUMNS}, 'kept' AS origin FROM txns ANTI JOIN winners USING (txn_id)
UNION ALL SELECT *, IF(txn_id IN (SELECT txn_id FROM txns), 'updated', 'inserted') FROM winners"""


def compare_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report before and after merging the feed and return the metrics that changed."""
    star = read_star(spark, folder)
    merged_star = star.replacing(txns=merge_feed(spark, folder))
    old_report, new_report = (
        publish_analyses(dataset, scratch_folder(spark, "report"))
        for dataset in (star, merged_star)
    )
    return diff_reports(old_report, new_report)


_REPORT_KEYS = ("analysis", "key1", "key2", "key3")
COMPARE_REPORTS_SQL = f"""
SELECT {", ".join(f"coalesce(a.{key}, b.{key}) AS {key}" for key in _REPORT_KEYS)},
       IF(a.analysis IS NULL, 'added', IF(b.analysis IS NULL, 'removed', 'changed')) AS change,
       a.row_count AS old_row_count, b.row_count AS new_row_count, a.pct AS old_pct,
       b.pct AS new_pct, a.amount AS old_amount, b.amount AS new_amount
FROM ({ANALYSIS_REPORT_SQL}) a
FULL JOIN (WITH txns AS ({MERGE_FEED_SQL}) FROM ({ANALYSIS_REPORT_SQL})) b
  ON {" AND ".join(f"a.{key} IS NOT DISTINCT FROM b.{key}" for key in _REPORT_KEYS)}
WHERE a IS DISTINCT FROM b"""


def refresh_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed in daily batches and return the stored monthly totals per bank and mode."""
    star = read_star(spark, folder)
    target = scratch_folder(spark, "rollup")
    return rollup.read_rollup(
        rollup.refresh_rollup(star, read_feed(spark, folder), target)
    )


REFRESH_MONTHLY_ROLLUP_SQL = f"""
SELECT {MONTH} AS month, bank_id, mode_id, count(*) AS total, {FAILURE_COUNT} AS failed,
       {FAILURE_RATE} AS failure_rate, {REVENUE_LOST} AS revenue_lost
FROM ({MERGE_FEED_SQL}) GROUP BY ALL"""


def reconcile_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the gateway feed with the warehouse and report the effect on lost revenue."""
    return feed.reconcile_feed(read_feed(spark, folder), read_star(spark, folder).txns)


_DIFFERING = ", ".join(
    f"IF(sent.{name} IS DISTINCT FROM kept.{name}, '{name}', NULL)"
    for name in feed.VALUE_COLUMNS
)
RECONCILE_FEED_SQL = f"""
SELECT sent.txn_id, messages,
       IF(kept.txn_id IS NULL, 'new', IF(concat({_DIFFERING}) = '', 'same', 'changed')) AS verdict,
       IF(verdict = 'changed', concat_ws(',', {_DIFFERING}), NULL) AS changed_columns,
       (IF(sent.status = 'FAILED', coalesce(sent.amount, 0), 0)
        - IF(kept.status = 'FAILED', kept.amount, 0))::DECIMAL(22, 2) AS lost_delta
FROM (SELECT *, count(DISTINCT message_id) OVER (PARTITION BY txn_id) AS messages
      FROM txn_feed QUALIFY {_LAST_WORD}) sent
LEFT JOIN txns kept ON kept.txn_id = sent.txn_id"""


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily feed latency metrics that show whether the live monitors are reliable."""
    return feed.feed_health(read_feed(spark, folder))


_LATE_FAILURE = "(status = 'FAILED' AND sent_at > txn_time + INTERVAL 2 HOUR)"
FEED_HEALTH_SQL = f"""
SELECT sent_at::DATE AS day, count(DISTINCT message_id) AS messages, count(*) - messages AS copies,
       {pct(f"count(DISTINCT message_id) FILTER {IS_LIVE}", "messages")} AS live_pct,
       max(floor((epoch_us(sent_at) - epoch_us(txn_time)) / 1e6))::BIGINT AS longest_delay_seconds,
       count(DISTINCT message_id) FILTER (status = 'FAILED' AND (sent_at >= txn_time) IS NOT true)
           AS untimed_failures,
       count(DISTINCT txn_id) FILTER (sent_at = first_late AND seen = 0) AS missed_failures,
       count(DISTINCT message_id) FILTER {_LATE_FAILURE} - missed_failures AS restated_failures
FROM (SELECT *, min(sent_at) FILTER {_LATE_FAILURE} OVER payment AS first_late,
             count(*) FILTER (status = 'FAILED' AND {IS_LIVE}) OVER payment AS seen
      FROM txn_feed WINDOW payment AS (PARTITION BY txn_id))
GROUP BY day"""


def payment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each payment with its validity interval (SCD Type 2)."""
    star = read_star(spark, folder)
    initial_history = history.get_or_create_history(
        star.txns, scratch_folder(spark, "history")
    )
    return history.update_history(initial_history, read_feed(spark, folder), star).read(
        history.HISTORY_TABLE
    )


_VALUES = ", ".join(feed.VALUE_COLUMNS)
PAYMENT_HISTORY_SQL = f"""
WITH states AS (
    SELECT {PAYMENT_COLUMNS}, NULL::TIMESTAMP AS valid_from FROM txns
    UNION ALL SELECT {PAYMENT_COLUMNS}, sent_at FROM {VALIDATED_MESSAGES} WHERE verdict = 'accepted'
    QUALIFY message_id = max(message_id) OVER (PARTITION BY txn_id, sent_at))
SELECT txn_id, row_number() OVER life::INT AS version, {_VALUES}, valid_from,
       lead(valid_from) OVER life AS valid_to
FROM (FROM states QUALIFY ({_VALUES}) IS DISTINCT FROM
          lag(({_VALUES})) OVER (PARTITION BY txn_id ORDER BY valid_from NULLS FIRST))
WINDOW life AS (PARTITION BY txn_id ORDER BY valid_from NULLS FIRST)"""


def delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Count lost, delayed and out-of-order gateway messages per hour."""
    return feed.delivery_lag(
        read_feed(spark, folder), read_table(spark, folder, ARRIVALS)
    )


DELIVERY_LAG_SQL = """
WITH messages AS (
    SELECT txn_id, sent_at, message_id, min(arrived_at) AS came,
           floor((epoch_us(came) - epoch_us(sent_at)) / 1e6)::BIGINT AS lag
    FROM txn_feed LEFT JOIN feed_arrivals USING (message_id) GROUP BY 1, 2, 3)
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS messages,
       count(*) - count(came) AS never_arrived, count(*) FILTER (lag > 900) AS stalled,
       count(*) FILTER (next_came < came) AS overtaken, max(lag) AS longest_lag_seconds
FROM (SELECT *, lead(came IGNORE NULLS) OVER payment AS next_came
      FROM messages WINDOW payment AS (PARTITION BY txn_id ORDER BY sent_at, message_id))
GROUP BY ALL"""
