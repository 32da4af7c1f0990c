"""Queries on bank reliability over time."""

from pyspark.sql import DataFrame, SparkSession

from payrel.operators import bank_history
from payrel.queries.sql_parts import (
    FAILURE_COUNT,
    REVENUE_LOST,
    MONTH,
    FAILURE_RATE,
    AFFECTED_USERS,
)
from payrel.sources.parquet import read_star


def bank_monthly_league(spark: SparkSession, folder: str) -> DataFrame:
    """Rank banks by monthly failure rate, with each bank's previous rank and rate change."""
    return bank_history.rank_banks_by_month(read_star(spark, folder))


BANK_MONTHLY_LEAGUE_SQL = f"""
SELECT *, lag(month) OVER history AS prev_month,
       (failure_rate_pct - lag(failure_rate_pct) OVER history)::DECIMAL(5, 2) AS change_pct_pts,
       lag(league_rank) OVER history AS prev_rank
FROM (SELECT *, rank() OVER (PARTITION BY month ORDER BY failure_rate_pct DESC)::INT AS league_rank
      FROM (SELECT bank_name, {MONTH} AS month, count(*) AS total_txns, {FAILURE_RATE} AS failure_rate_pct
            FROM txns NATURAL JOIN banks GROUP BY ALL))
WINDOW history AS (PARTITION BY bank_name ORDER BY month)"""


def rate_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose monthly changes in the overall failure rate into per-bank rate and mix effects."""
    return bank_history.rate_change_drivers(read_star(spark, folder))


RATE_CHANGE_DRIVERS_SQL = f"""
WITH cells AS (
    SELECT *, n / sum(n) OVER (PARTITION BY month) AS w
    FROM (SELECT {MONTH} AS month, bank_name, count(*) AS n, 100 * {FAILURE_COUNT} / count(*) AS r
          FROM txns NATURAL JOIN banks GROUP BY ALL)),
steps AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS earlier FROM cells GROUP BY month
    QUALIFY earlier IS NOT NULL),
sides AS (
    FROM (SELECT month, bank_name, w AS w1, r AS r1 FROM steps NATURAL JOIN cells)
    FULL JOIN (SELECT steps.month, bank_name, w AS w0, r AS r0
               FROM steps JOIN cells ON cells.month = earlier) USING (month, bank_name))
SELECT month, bank_name,
       coalesce((r1 - r0) * (w0 + w1) / 2, 0) AS rate_pts,
       (coalesce(w1, 0) - coalesce(w0, 0)) * coalesce((r0 + r1) / 2, r0, r1) AS mix_pts
FROM sides"""


def daily_bank_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days on which a bank's failure rate spiked above its trailing four-week baseline."""
    return bank_history.daily_bank_spikes(read_star(spark, folder))


DAILY_BANK_SPIKES_SQL = f"""
SELECT *, (failed * base_total - total * base_failed)
           / nullif(sqrt(total::HUGEINT * base_failed * (base_total - base_failed)), 0) AS z_score,
       coalesce(z_score > 3, false) AS is_spike
FROM (SELECT *, coalesce(sum(total) OVER base, 0)::BIGINT AS base_total,
             coalesce(sum(failed) OVER base, 0)::BIGINT AS base_failed
      FROM (SELECT bank_name, txn_time::DATE AS day, count(*) AS total, {FAILURE_COUNT} AS failed
            FROM txns NATURAL JOIN banks GROUP BY ALL)
      WINDOW base AS (PARTITION BY bank_name ORDER BY day
                      RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))"""


def bank_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bank's outages with their time span, affected users, cost and top reason."""
    return bank_history.bank_incidents(read_star(spark, folder))


BANK_INCIDENTS_SQL = f"""
WITH payments AS (
    SELECT *, date_trunc('hour', txn_time) AS clock_hour
    FROM txns NATURAL JOIN banks LEFT JOIN failure_reasons USING (reason_id)),
bad_hours AS (
    SELECT bank_name, clock_hour,
           lag(clock_hour) OVER (PARTITION BY bank_name ORDER BY clock_hour) AS last_bad
    FROM payments GROUP BY bank_name, clock_hour
    HAVING {FAILURE_COUNT} >= 3 AND 2 * {FAILURE_COUNT} >= count(*)),
incidents AS (
    SELECT bank_name, clock_hour,
           max(clock_hour) FILTER (last_bad IS DISTINCT FROM clock_hour - INTERVAL 1 HOUR)
               OVER (PARTITION BY bank_name ORDER BY clock_hour) AS start_time
    FROM bad_hours),
during AS (
    SELECT *, count(reason_text) FILTER (status = 'FAILED')
                  OVER (PARTITION BY bank_name, start_time, reason_text) AS votes
    FROM payments NATURAL JOIN incidents)
SELECT bank_name, start_time, max(clock_hour) + INTERVAL 1 HOUR AS end_time,
       count(*) AS total_txns, {FAILURE_COUNT} AS failed_txns, {AFFECTED_USERS} AS users_hit,
       {REVENUE_LOST} AS revenue_lost,
       first(reason_text ORDER BY votes DESC, reason_text) FILTER (votes > 0) AS top_reason
FROM during GROUP BY ALL"""


def rate_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bank's stable failure rate periods, whose bounds mark regressions and fixes."""
    return bank_history.rate_change_points(read_star(spark, folder))
