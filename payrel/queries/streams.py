"""Queries that run each streaming job until it has processed the entire stored feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from payrel.queries.sql_parts import (
    FAILURE_COUNT,
    IN_SEGMENT,
    IS_LIVE,
    VALIDATED_MESSAGES,
    REVENUE_LOST,
    REVENUE_LOST_OR_NULL,
    FAILURE_RATE,
    AFFECTED_USERS,
)
from payrel.schema import ARRIVALS, FEED
from payrel.sources.parquet import read_feed, read_star, table_path
from payrel.streaming import closing, ingest, journeys, rates
from payrel.streaming.feed import read_feed_stream
from payrel.streaming.jobs import StreamJob
from payrel.streaming.live import FINAL, read_results
from payrel.workspace import scratch_folder

_LIVE = f"(SELECT DISTINCT * FROM txn_feed WHERE {IS_LIVE})"
_JOURNEY = "journey AS (PARTITION BY user_id ORDER BY txn_time, message_id)"


def _run_stream_job(
    spark: SparkSession, folder: str, job: Callable[..., StreamJob], *arguments: object
) -> DataFrame:
    feed = read_feed_stream(spark, table_path(folder, FEED.name))
    return job(feed, *arguments).catch_up(scratch_folder(spark, "stream"))


def _run_monitor_to_completion(
    spark: SparkSession, folder: str, job: Callable[..., StreamJob], *arguments: object
) -> DataFrame:
    """Run a monitor to the end of the feed, close it, and return its append-only results table."""
    feed = read_feed_stream(spark, table_path(folder, FEED.name))
    return read_results(
        job(feed, *arguments).close(scratch_folder(spark, "stream")), FINAL
    )


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated log and quarantine messages with validation result, labels and delay."""
    return _run_stream_job(
        spark, folder, ingest.ingest, lambda: read_star(spark, folder)
    )


STREAM_INGEST_SQL = f"""
SELECT message_id, txn_id, verdict, bank_name, mode_name,
       floor((epoch_us(sent_at) - epoch_us(txn_time)) / 1e6)::BIGINT AS delay_seconds
FROM {VALIDATED_MESSAGES} LEFT JOIN banks USING (bank_id) LEFT JOIN payment_modes USING (mode_id)"""


def stream_bank_league(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the live bank leaderboard, with corrections superseding earlier payment versions."""
    return _run_stream_job(
        spark, folder, ingest.live_bank_league, read_star(spark, folder)
    )


STREAM_BANK_LEAGUE_SQL = f"""
SELECT bank_name, count(*) AS total_txns, {FAILURE_COUNT} AS failed_txns, {FAILURE_RATE} AS failure_rate_pct,
       {REVENUE_LOST_OR_NULL} AS revenue_lost
FROM (FROM txn_feed NATURAL JOIN banks WHERE status IN ('SUCCESS', 'FAILED') AND amount IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY sent_at DESC, message_id DESC) = 1)
GROUP BY ALL"""


def stream_hourly_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the live failure rate and lost revenue per mode in hourly tumbling windows."""
    return _run_stream_job(
        spark, folder, rates.hourly_failures, read_star(spark, folder)
    )


STREAM_HOURLY_FAILURES_SQL = f"""
SELECT date_trunc('hour', txn_time) AS hour_start, mode_name, count(*) AS total,
       {FAILURE_COUNT} AS failed, {FAILURE_RATE} AS failure_rate, {REVENUE_LOST} AS revenue_lost
FROM {_LIVE} LEFT JOIN payment_modes USING (mode_id) GROUP BY ALL"""


def stream_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for one-hour sliding windows in which a bank's failure rate is at least 50%."""
    return _run_monitor_to_completion(
        spark, folder, rates.failure_alerts, read_star(spark, folder)
    )


STREAM_FAILURE_ALERTS_SQL = f"""
SELECT bank_name, time_bucket(INTERVAL 15 MINUTE, txn_time) - to_minutes(back) AS window_start,
       count(*) AS total, {FAILURE_COUNT} AS failed, {REVENUE_LOST} AS revenue_lost
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {_LIVE} NATURAL JOIN banks)
GROUP BY ALL HAVING failed >= 3 AND 2 * failed >= total"""


def stream_pocket_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily failure metrics for the suspect segment with the rest of the platform."""
    return _run_stream_job(
        spark, folder, rates.pocket_monitor, read_star(spark, folder)
    )


STREAM_POCKET_MONITOR_SQL = f"""
SELECT txn_time::DATE AS day, {IN_SEGMENT} AS in_pocket, count(*) AS total, {FAILURE_RATE} AS failure_rate,
       {AFFECTED_USERS} AS users_hit, {REVENUE_LOST} AS revenue_lost
FROM {_LIVE} NATURAL JOIN banks NATURAL JOIN devices GROUP BY ALL"""


def stream_checkout_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's payment attempts and flag sessions that ended in failure."""
    return _run_stream_job(spark, folder, journeys.checkout_sessions)


STREAM_CHECKOUT_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, txn_time > lag(txn_time) OVER journey + INTERVAL 30 MINUTE AS after_pause
    FROM {_LIVE} WHERE user_id IS NOT NULL WINDOW {_JOURNEY})
SELECT user_id, min(txn_time) AS session_start, max(txn_time) AS session_end, count(*) AS attempts,
       {FAILURE_COUNT} AS failed, last(status ORDER BY txn_time, message_id) = 'FAILED' AS ended_failed
FROM (SELECT *, count(*) FILTER (after_pause) OVER journey AS pauses FROM gaps WINDOW {_JOURNEY})
GROUP BY user_id, pauses"""


def stream_unrecovered_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return failures with no successful retry within 30 minutes, for follow-up."""
    return _run_monitor_to_completion(spark, folder, journeys.unrecovered_failures)


STREAM_UNRECOVERED_FAILURES_SQL = f"""
SELECT message_id, txn_id, user_id, merchant_id, amount, txn_time FROM {_LIVE} failure
WHERE status = 'FAILED' AND user_id IS NOT NULL AND merchant_id IS NOT NULL AND amount IS NOT NULL
  AND NOT EXISTS (
      FROM {_LIVE} success
      WHERE success.status = 'SUCCESS' AND success.user_id = failure.user_id
        AND success.merchant_id = failure.merchant_id AND success.amount = failure.amount
        AND success.txn_time BETWEEN failure.txn_time AND failure.txn_time + INTERVAL 30 MINUTE)"""


def stream_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find users with three or more consecutive failures, who need another payment method."""
    return _run_stream_job(spark, folder, journeys.failure_streaks)


STREAM_FAILURE_STREAKS_SQL = f"""
SELECT user_id, first(message_id ORDER BY txn_time, message_id) AS first_message_id,
       min(txn_time) AS start_time, max(txn_time) AS end_time, count(*) AS failures,
       bool_or(is_latest) AS still_open
FROM (SELECT *, count(*) FILTER (status = 'SUCCESS') OVER journey AS successes,
             lead(message_id) OVER journey IS NULL AS is_latest
      FROM {_LIVE} WHERE user_id IS NOT NULL WINDOW {_JOURNEY})
WHERE status = 'FAILED' GROUP BY user_id, successes HAVING failures >= 3"""


def stream_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deltas that each daily close applied to the totals per payment day and bank."""
    arrivals = read_feed_stream(
        spark, table_path(folder, ARRIVALS.name), table=ARRIVALS
    )
    job = closing.daily_close(
        arrivals, lambda: read_feed(spark, folder), read_star(spark, folder)
    )
    return job.read(job.close(scratch_folder(spark, "stream")))


STREAM_DAILY_CLOSE_SQL = f"""
WITH arrived AS (SELECT message_id, min(arrived_at)::DATE AS day FROM feed_arrivals GROUP BY ALL),
versions AS (
    FROM {VALIDATED_MESSAGES} NATURAL JOIN arrived WHERE verdict = 'accepted'
    UNION ALL BY NAME SELECT *, '-infinity'::DATE AS day FROM txns),
moments AS (SELECT DISTINCT day AS close_day, unnest([-1, 1]) AS sign FROM arrived),
standing AS (
    FROM moments JOIN versions ON day <= close_day + least(sign, 0)
    QUALIFY row_number() OVER (
        PARTITION BY close_day, sign, txn_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1)
SELECT close_day, txn_time::DATE AS payment_day, bank_id, sum(sign)::BIGINT AS txns_delta,
       sum(IF(status = 'FAILED', sign, 0))::BIGINT AS failed_delta,
       sum(IF(status = 'FAILED', sign * amount, 0))::DECIMAL(22, 2) AS lost_delta
FROM standing GROUP BY ALL HAVING txns_delta <> 0 OR failed_delta <> 0 OR lost_delta <> 0"""
