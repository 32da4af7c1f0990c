"""Queries for root cause analysis and rule-based failure risk scoring."""

from pyspark.sql import DataFrame, SparkSession

from payrel.operators import amounts, recommendations, risk, root_causes
from payrel.operators.dashboard import build_payment_view
from payrel.queries.sql_parts import (
    DEVICE,
    FAILURE_COUNT,
    IN_SEGMENT,
    REVENUE_LOST,
    MONTH,
    FAILURE_RATE,
    PAYMENT_VIEW,
    AFFECTED_USERS,
    pct,
)
from payrel.sources.parquet import read_star
from payrel.sources.store import publish_table
from payrel.workspace import scratch_folder

_POCKET_KEYS = "bank_name, mode_name, device_type, hour_block"
_DEPTH = f"(4 - bit_count(grouping({_POCKET_KEYS})))::INT"


def findings_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the write-up metrics: the worst and best bank, mode, device and hour."""
    return root_causes.findings_summary(read_star(spark, folder))


FINDINGS_SUMMARY_SQL = f"""
WITH labelled AS (
    SELECT 'bank' AS dimension, bank_name AS label, status, amount FROM txns NATURAL JOIN banks
    UNION ALL SELECT 'mode', mode_name, status, amount FROM txns NATURAL JOIN payment_modes
    UNION ALL SELECT 'device', {DEVICE}, status, amount FROM txns NATURAL JOIN devices
    UNION ALL SELECT 'hour', strftime(txn_time, '%H'), status, amount FROM txns),
rated AS (
    SELECT dimension, label, count(*) AS n, {FAILURE_COUNT} AS f, {FAILURE_RATE} AS rate, {REVENUE_LOST} AS lost
    FROM labelled GROUP BY ALL)
SELECT dimension, first(label ORDER BY rate DESC, label) AS worst_label, max(rate) AS worst_rate,
       first(label ORDER BY rate, label) AS best_label, min(rate) AS best_rate,
       {pct("sum(f)", "sum(n)")} AS overall_rate, worst_rate / nullif(best_rate, 0) AS times_best,
       first(lost ORDER BY rate DESC, label) AS worst_lost,
       worst_lost / nullif(sum(lost), 0) AS lost_share
FROM rated GROUP BY dimension"""


def failure_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize every dashboard rollup so that dashboards never scan the payments."""
    cube = root_causes.failure_cube(read_star(spark, folder))
    return publish_table(cube, scratch_folder(spark, "cube"), "failure_cube")


FAILURE_CUBE_SQL = f"""
SELECT bank_name, mode_name, device_type, hour, month, count(*) AS total, {FAILURE_COUNT} AS failed,
       {FAILURE_RATE} AS failure_rate, {REVENUE_LOST} AS revenue_lost
FROM {PAYMENT_VIEW} GROUP BY CUBE (bank_name, mode_name, device_type, hour, month) HAVING total > 0"""


def pocket_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the bank, mode, device type and time-of-day segments with the highest failure rates."""
    return root_causes.find_worst_segments(read_star(spark, folder))


POCKET_SEARCH_SQL = f"""
WITH pockets AS (
    SELECT {_DEPTH} AS depth, {_POCKET_KEYS}, count(*) AS total_txns, {FAILURE_COUNT} AS f,
           {FAILURE_RATE} AS failure_rate_pct, {REVENUE_LOST} AS revenue_lost,
           max(count(*)) OVER () AS all_n, max({FAILURE_COUNT}) OVER () AS all_f
    FROM {PAYMENT_VIEW} GROUP BY CUBE ({_POCKET_KEYS}))
SELECT depth,
       row_number() OVER (PARTITION BY depth ORDER BY failure_rate_pct DESC, {_POCKET_KEYS})::INT
           AS position,
       {_POCKET_KEYS}, total_txns, failure_rate_pct, revenue_lost,
       {pct("all_f - f", "all_n - total_txns")} AS rest_rate_pct
FROM pockets WHERE depth > 0 AND total_txns > 50 QUALIFY position <= 10"""


def peel_root_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Find up to five distinct root causes, excluding each one's payments from later rounds."""
    return root_causes.isolate_root_causes(read_star(spark, folder))


def _root_cause_round_sql(step: int) -> str:
    remaining_cte = f"left_{step - 1}"
    segment_predicate = " AND ".join(
        f"coalesce(cause.{key} = payment.{key}, true)"
        for key in root_causes.SEGMENT_KEYS
    )
    return f"""
    cause_{step} AS MATERIALIZED (
        SELECT {step} AS round_no, * EXCLUDE (depth, all_n, all_f),
               (failed_txns * all_n - total_txns * all_f) / (all_n * sqrt(total_txns)) AS score
        FROM (SELECT {_POCKET_KEYS}, count(*) AS total_txns, {FAILURE_COUNT} AS failed_txns,
                     {REVENUE_LOST} AS revenue_lost, {_DEPTH} AS depth,
                     max(count(*)) OVER () AS all_n, max({FAILURE_COUNT}) OVER () AS all_f
              FROM {remaining_cte} GROUP BY CUBE ({_POCKET_KEYS}))
        WHERE total_txns > 50 AND score > 0 ORDER BY score DESC, depth, {_POCKET_KEYS} LIMIT 1),
    left_{step} AS MATERIALIZED (
        FROM {remaining_cte} payment WHERE NOT EXISTS (FROM cause_{step} cause WHERE {segment_predicate}))"""


PEEL_ROOT_CAUSES_SQL = f"""
WITH left_0 AS {PAYMENT_VIEW}, {", ".join(map(_root_cause_round_sql, range(1, 6)))}
{" UNION ALL ".join(f"FROM cause_{step}" for step in range(1, 6))}"""


def pocket_reason_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the failure reason distribution of the suspect segment with all other payments."""
    return root_causes.compare_segment_reasons(read_star(spark, folder))


POCKET_REASON_MIX_SQL = f"""
SELECT *, {pct("pocket_failures", "sum(pocket_failures) OVER ()")} AS pocket_pct,
       {pct("rest_failures", "sum(rest_failures) OVER ()")} AS rest_pct,
       pocket_failures * sum(rest_failures) OVER ()
           / nullif(rest_failures * sum(pocket_failures) OVER (), 0) AS lift
FROM (SELECT reason_text, count(*) FILTER ({IN_SEGMENT}) AS pocket_failures,
             count(*) - pocket_failures AS rest_failures
      FROM txns NATURAL JOIN banks NATURAL JOIN devices NATURAL JOIN failure_reasons
      WHERE status = 'FAILED' GROUP BY reason_text)"""


def fallback_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate revenue recoverable by an overnight fallback to other banks, per bank and mode."""
    return root_causes.fallback_savings(read_star(spark, folder))


FALLBACK_SAVINGS_SQL = f"""
WITH overnight AS (
    FROM txns NATURAL JOIN banks NATURAL JOIN payment_modes WHERE hour(txn_time) < 3),
routes AS (
    SELECT bank_name, mode_name, count(*) AS total_txns, {FAILURE_COUNT} AS failed_txns,
           {REVENUE_LOST} AS revenue_lost,
           (SELECT avg((peer.status <> 'FAILED')::INT) FROM overnight peer
            WHERE peer.mode_name = own.mode_name AND peer.bank_name <> own.bank_name) peer_success
    FROM overnight own GROUP BY bank_name, mode_name)
SELECT *, revenue_lost * peer_success AS recoverable FROM routes WHERE failed_txns > 0"""


def failure_by_amount_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure rate by amount decile within each payment mode."""
    return amounts.failure_by_amount_decile(read_star(spark, folder))


FAILURE_BY_AMOUNT_DECILE_SQL = f"""
SELECT mode_name, (1 + 10 * smaller // n)::INT AS decile, min(amount) AS min_amount,
       max(amount) AS max_amount, count(*) AS total_txns, {FAILURE_RATE} AS failure_rate_pct,
       {REVENUE_LOST} AS revenue_lost
FROM (SELECT *, rank() OVER (PARTITION BY mode_name ORDER BY amount) - 1 AS smaller,
             count(*) OVER (PARTITION BY mode_name) AS n
      FROM txns NATURAL JOIN payment_modes)
GROUP BY ALL"""


def score_failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Score each payment's failure probability using the fixed risk rules."""
    scored_df = risk.score_failure_risk(build_payment_view(read_star(spark, folder)))
    return scored_df.select("txn_id", "p_fail")


_RISK = f"""least(0.9, 0.055::DOUBLE
    * IF(bank_name = 'Zorvani Bank', 3.4, 1)
    * IF(bank_name IN ('Kelmira Bank', 'Dravosh Bank', 'Ombrath Bank'), 1.35, 1)
    * IF(hour < 3, 2.3, IF(hour < 5, 1.4, 1))
    * IF(device_type = 'Android', IF(os_version = '8', 1.7, 1.12), 1)
    * CASE mode_name WHEN 'Portal' THEN 1.5 WHEN 'Prepaid' THEN 1.2 WHEN 'Credit' THEN 1.1
                     WHEN 'Instant' THEN 0.85 ELSE 1 END
    * IF({IN_SEGMENT}, 1.6, 1))"""
SCORE_FAILURE_RISK_SQL = f"SELECT txn_id, {_RISK} AS p_fail FROM {PAYMENT_VIEW}"


def risk_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare observed failures with those the fixed risk rules predict, per bank and month."""
    return risk.risk_calibration(build_payment_view(read_star(spark, folder)))


RISK_CALIBRATION_SQL = f"""
SELECT bank_name, month, count(*) AS total_txns, {FAILURE_COUNT} AS failed_txns,
       sum({_RISK}) AS expected_failed, failed_txns / expected_failed AS observed_ratio,
       {REVENUE_LOST} AS revenue_lost, sum({_RISK} * amount) AS expected_lost
FROM {PAYMENT_VIEW} GROUP BY bank_name, month"""


def recommendation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend a bank to escalate, a route for overnight fallback and an OS version to upgrade."""
    return recommendations.build_recommendations(read_star(spark, folder))


# Covers every column except the recommendation text.
RECOMMENDATION_FIGURES_SQL = f"""
WITH payments AS (
    SELECT *, IF(status = 'FAILED', reason_text, NULL) AS reason
    FROM {PAYMENT_VIEW} LEFT JOIN failure_reasons USING (reason_id)),
candidates AS (
    SELECT *, unnest(['incident', 'fallback', 'upgrade']) AS action,
           unnest([[bank_name], [bank_name, mode_name],
                   [IF(device_type = 'Android', os_version, NULL)]]) AS names
    FROM payments),
worst AS (
    SELECT action, first(names ORDER BY rate DESC, names) AS names
    FROM (SELECT action, names, {FAILURE_RATE} AS rate FROM candidates WHERE names[1] IS NOT NULL
          GROUP BY ALL HAVING count(*) > 50)
    GROUP BY action),
covered AS (FROM candidates NATURAL JOIN worst WHERE hour < 3 OR action = 'upgrade'),
inflated AS (
    SELECT action, first(reason ORDER BY own * all_stated - usual * own_stated DESC, reason)
               FILTER (own * all_stated > usual * own_stated) AS inflated_reason
    FROM (SELECT action, reason, count(reason) AS own,
                 sum(own) OVER (PARTITION BY action) AS own_stated
          FROM covered GROUP BY action, reason)
    JOIN (SELECT reason, count(reason) AS usual, sum(usual) OVER () AS all_stated
          FROM payments GROUP BY reason) USING (reason)
    GROUP BY action)
SELECT action, array_to_string(names, ' / ') AS target, count(*) AS total_txns,
       {FAILURE_RATE} AS failure_rate_pct,
       (failure_rate_pct - (SELECT {FAILURE_RATE} FROM payments))::DECIMAL(5, 2) AS points_above,
       {pct("count(*)", "(SELECT count(*) FROM payments)")} AS volume_pct,
       {AFFECTED_USERS} AS users_hit, {REVENUE_LOST} AS revenue_lost, inflated_reason
FROM covered LEFT JOIN inflated USING (action) GROUP BY action, names, inflated_reason"""


def upgrade_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare failure rate changes for users who left the old OS version and users who stayed."""
    return recommendations.upgrade_effect(read_star(spark, folder))


UPGRADE_EFFECT_SQL = f"""
WITH months AS (
    SELECT user_id, month, sum(total) AS total, sum(failed) AS failed,
           first(os_version ORDER BY total DESC, os_version) AS build
    FROM (SELECT user_id, {MONTH} AS month, os_version, count(*) AS total, {FAILURE_COUNT} AS failed
          FROM txns NATURAL JOIN devices
          WHERE device_type = 'Android' AND os_version IS NOT NULL GROUP BY ALL)
    GROUP BY ALL),
cohorts AS (
    SELECT now.month, now.build <> '8' AS moved, count(*) AS users,
           sum(past.total)::BIGINT AS before_txns, sum(now.total)::BIGINT AS after_txns,
           {pct("sum(past.failed)", "sum(past.total)")} AS before_rate,
           {pct("sum(now.failed)", "sum(now.total)")} AS after_rate,
           (after_rate - before_rate)::DECIMAL(5, 2) AS change_pts
    FROM months past JOIN months now
      ON now.user_id = past.user_id AND now.month = past.month + INTERVAL 1 MONTH
    WHERE past.build = '8' GROUP BY 1, 2)
SELECT own.*, (own.change_pts - stayed.change_pts)::DECIMAL(5, 2) AS effect_pts
FROM cohorts own LEFT JOIN cohorts stayed
  ON stayed.month = own.month AND own.moved AND NOT stayed.moved"""
