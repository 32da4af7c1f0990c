"""Queries for merchant, user and payment retry analytics."""

from pyspark.sql import DataFrame, SparkSession

from payrel.operators import coverage, customers, recommendations, retries
from payrel.queries.sql_parts import (
    FAILURE_COUNT,
    REVENUE_LOST,
    MONTH,
    FAILURE_RATE,
    AFFECTED_USERS,
    pct,
)
from payrel.schema import SAVED_ROUTES
from payrel.sources.parquet import read_star, read_table

_PURCHASE = (
    "purchase AS (PARTITION BY user_id, merchant_id, amount ORDER BY txn_time, txn_id)"
)


def merchant_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's failure rate, lost revenue, affected users and top failure reason."""
    return customers.merchant_scorecard(read_star(spark, folder))


MERCHANT_SCORECARD_SQL = f"""
SELECT merchant_id, merchant_name, category, count(txn_id) AS total_txns,
       {FAILURE_COUNT} AS failed_txns, {AFFECTED_USERS} AS users_hit, {REVENUE_LOST} AS revenue_lost,
       {pct(FAILURE_COUNT, "count(txn_id)")} AS failure_rate_pct,
       first(reason_text ORDER BY votes DESC, reason_text) FILTER (votes > 0) AS top_reason
FROM merchants LEFT JOIN (
    SELECT *, count(reason_text) FILTER (status = 'FAILED')
                  OVER (PARTITION BY merchant_id, reason_text) AS votes
    FROM txns LEFT JOIN failure_reasons USING (reason_id)) USING (merchant_id)
GROUP BY ALL"""


def worst_merchants_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten merchants with the highest failure rates in each category."""
    return customers.worst_merchants_by_category(read_star(spark, folder))


WORST_MERCHANTS_BY_CATEGORY_SQL = f"""
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY failure_rate_pct DESC, merchant_id)::INT
           AS position,
       * EXCLUDE (category)
FROM (SELECT category, merchant_id, merchant_name, count(*) AS total_txns,
             {FAILURE_RATE} AS failure_rate_pct,
             {pct(f"sum({FAILURE_COUNT}) OVER peers", "sum(count(*)) OVER peers")} AS category_rate_pct
      FROM txns NATURAL JOIN merchants GROUP BY 1, 2, 3 WINDOW peers AS (PARTITION BY category))
WHERE total_txns > 50 QUALIFY position <= 10"""


def failure_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate failure metrics by the paying user's city."""
    return customers.failure_by_city(read_star(spark, folder))


FAILURE_BY_CITY_SQL = f"""
SELECT nullif(lower(trim(city, ' ')), '') AS city, count(*) AS total_txns,
       {FAILURE_RATE} AS failure_rate_pct, count(DISTINCT user_id) AS paying_users,
       {AFFECTED_USERS} AS users_hit, {REVENUE_LOST} AS revenue_lost
FROM txns NATURAL JOIN users GROUP BY 1"""


def upgrade_prompt_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return users still on the old Android version, with their failures and lost revenue on it."""
    return customers.upgrade_prompt_users(read_star(spark, folder))


UPGRADE_PROMPT_USERS_SQL = f"""
SELECT user_id, name, max(txn_time) AS last_seen, count(*) AS old_txns, {FAILURE_COUNT} AS old_failed,
       {REVENUE_LOST} AS revenue_lost
FROM (FROM txns NATURAL JOIN users NATURAL JOIN devices WHERE device_type = 'Android'
      QUALIFY first_value(os_version)
          OVER (PARTITION BY user_id ORDER BY txn_time DESC, txn_id DESC) = '8')
WHERE os_version = '8' GROUP BY ALL"""


def return_after_first_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 30-day user retention by monthly cohort and first-payment outcome."""
    return customers.return_after_first_payment(read_star(spark, folder).txns)


RETURN_AFTER_FIRST_PAYMENT_SQL = f"""
WITH firsts AS (
    FROM txns QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY txn_time, txn_id) = 1)
SELECT cohort, first_failed, count(*) AS users, count(*) FILTER (came_back) AS returned,
       {pct("returned", "count(*)")} AS return_pct
FROM (SELECT {MONTH} AS cohort, status = 'FAILED' AS first_failed,
             EXISTS (FROM txns later WHERE later.user_id = firsts.user_id
                     AND later.txn_time::DATE - firsts.txn_time::DATE BETWEEN 1 AND 30) came_back
      FROM firsts)
GROUP BY cohort, first_failed"""


def loss_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank users by lost revenue and compute their cumulative share of the total."""
    return customers.loss_concentration(read_star(spark, folder).txns)


LOSS_CONCENTRATION_SQL = f"""
SELECT *, row_number() OVER ranking AS position,
       (sum(revenue_lost) OVER ranking)::DECIMAL(22, 2) AS cumulative_lost,
       cumulative_lost / nullif(sum(revenue_lost) OVER (), 0) AS cumulative_share
FROM (SELECT user_id, count(*) AS failed_txns, {REVENUE_LOST} AS revenue_lost
      FROM txns WHERE status = 'FAILED' GROUP BY ALL)
WINDOW ranking AS (ORDER BY revenue_lost DESC, user_id)"""


def retry_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Match each failure to its first successful retry, if any, with delay and route changes."""
    return retries.retry_recovery(read_star(spark, folder).txns)


RETRY_RECOVERY_SQL = """
SELECT failure.txn_id, success.txn_id AS recovery_txn_id,
       floor(epoch(success.txn_time - failure.txn_time))::BIGINT AS seconds_to_recover,
       success.bank_id <> failure.bank_id AS switched_bank,
       success.mode_id <> failure.mode_id AS switched_mode
FROM txns failure LEFT JOIN txns success
  ON success.status = 'SUCCESS' AND success.user_id = failure.user_id
 AND success.merchant_id = failure.merchant_id AND success.amount = failure.amount
 AND success.txn_time > failure.txn_time
 AND success.txn_time <= failure.txn_time + INTERVAL 30 MINUTE
WHERE failure.status = 'FAILED'
QUALIFY row_number() OVER (PARTITION BY failure.txn_id ORDER BY success.txn_time, success.txn_id)
        = 1"""


def net_revenue_lost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lost revenue net of retries, by bank and month."""
    return retries.net_revenue_lost(read_star(spark, folder))


NET_REVENUE_LOST_SQL = f"""
WITH linked AS (
    SELECT *, lag(status) OVER purchase = 'FAILED'
              AND txn_time <= lag(txn_time) OVER purchase + INTERVAL 30 MINUTE AS is_retry
    FROM txns WINDOW {_PURCHASE}),
numbered AS (
    SELECT *, count(*) FILTER (is_retry IS NOT true) OVER purchase AS purchase_no
    FROM linked WINDOW {_PURCHASE}),
purchases AS (
    SELECT amount, first(bank_id ORDER BY txn_time, txn_id) AS bank_id, min({MONTH}) AS month,
           count(*) AS tries, {FAILURE_COUNT} AS failures,
           last(status ORDER BY txn_time, txn_id) = 'FAILED' AS given_up
    FROM numbered GROUP BY user_id, merchant_id, amount, purchase_no)
SELECT bank_name, month, count(*) AS purchases, sum(tries)::BIGINT AS attempts,
       count(*) FILTER (failures > 0 AND NOT given_up) AS recovered,
       count(*) FILTER (given_up) AS abandoned,
       sum(failures * amount)::DECIMAL(22, 2) AS gross_lost,
       sum(IF(given_up, amount, 0))::DECIMAL(22, 2) AS net_lost
FROM purchases NATURAL JOIN banks GROUP BY ALL"""


def double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful payments that are likely duplicate charges for the same purchase."""
    return retries.find_double_charges(read_star(spark, folder).txns)


DOUBLE_CHARGES_SQL = f"""
SELECT txn_id, lag(txn_id) OVER purchase AS previous_txn_id, user_id, merchant_id, amount,
       floor(epoch(txn_time - lag(txn_time) OVER purchase))::BIGINT AS gap_seconds
FROM txns WHERE status = 'SUCCESS' AND amount > 0 WINDOW {_PURCHASE}
QUALIFY txn_time <= lag(txn_time) OVER purchase + INTERVAL 60 SECOND"""


def saved_route_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend a saved bank and mode to users whose latest payment failed."""
    saved_routes = read_table(spark, folder, SAVED_ROUTES)
    return recommendations.saved_route_offers(
        read_star(spark, folder).txns, saved_routes
    )


SAVED_ROUTE_OFFERS_SQL = f"""
WITH rates AS (SELECT bank_id, mode_id, count(*) AS total, {FAILURE_RATE} AS rate FROM txns GROUP BY ALL),
latest AS (
    FROM txns NATURAL JOIN rates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY txn_time DESC, txn_id DESC) = 1)
SELECT user_id, txn_id, latest.rate AS failure_rate_pct, offer.bank_id AS offer_bank_id,
       offer.mode_id AS offer_mode_id, offer.rate AS offer_failure_rate_pct
FROM latest JOIN (FROM user_routes NATURAL JOIN rates WHERE total > 50) offer USING (user_id)
WHERE status = 'FAILED' AND offer.rate < latest.rate
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY offer.rate, offer.bank_id, offer.mode_id) = 1"""


def plan_fallback_gateway(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select ten fallback gateway routes and report each one's added failure coverage."""
    saved_routes = read_table(spark, folder, SAVED_ROUTES)
    return coverage.plan_fallback_gateway(read_star(spark, folder).txns, saved_routes)


def _round_sql(number: int) -> str:
    return f"""round_{number} AS MATERIALIZED (
        SELECT {number} AS round_no, bank_id, mode_id, count(*) AS failures,
               count(DISTINCT user_id) AS users_reached, sum(amount)::DECIMAL(22, 2) AS revenue_lost
        FROM open_{number} GROUP BY ALL ORDER BY failures DESC, bank_id, mode_id LIMIT 1),
    open_{number + 1} AS MATERIALIZED (
        FROM open_{number}
        WHERE txn_id NOT IN (SELECT txn_id FROM open_{number} NATURAL JOIN round_{number}))"""


_ROUNDS = range(1, coverage.ROUNDS + 1)
_ALL_FAILURES = f"(SELECT {FAILURE_COUNT} FROM txns)"
PLAN_FALLBACK_GATEWAY_SQL = f"""
WITH eligible AS (
    SELECT bank_id, mode_id FROM txns GROUP BY ALL
    HAVING {FAILURE_COUNT} * (SELECT count(*) FROM txns) <= {_ALL_FAILURES} * count(*)),
open_1 AS MATERIALIZED (
    SELECT DISTINCT txn_id, user_id, amount, saved.bank_id, saved.mode_id
    FROM txns JOIN (FROM user_routes NATURAL JOIN eligible) saved USING (user_id)
    WHERE status = 'FAILED' AND saved.bank_id <> txns.bank_id),
{", ".join(map(_round_sql, _ROUNDS))}
SELECT *, {pct("sum(failures) OVER (ORDER BY round_no)", _ALL_FAILURES)} AS covered_pct
FROM ({" UNION ALL ".join(f"FROM round_{number}" for number in _ROUNDS)})"""
