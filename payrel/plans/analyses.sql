/* The eleven diagnostic analyses in Spark SQL; copy this file to ask questions of your own.

   :minimum  a bank's pairing is ranked only if it has more payments than this
   :top      how many of the worst pairings to list
   :suspect  the bank whose overnight payments on Android are set against all others */

-- 100 * part / whole, rounded half up in whole numbers, so that no tie is missed.
CREATE OR REPLACE TEMPORARY FUNCTION percent_of(part BIGINT, whole BIGINT) RETURNS DECIMAL(5, 2)
RETURN CAST((part * 20000 + whole) DIV (2 * whole) * 0.01 AS DECIMAL(5, 2));

-- The only scan of the payments. It leaves some thousands of subtotals, which answer all the rest.
CREATE OR REPLACE TEMPORARY VIEW subtotals AS
SELECT /*+ REPARTITION(1) */
       CASE 0 WHEN grouping(bank_id) THEN 'route' WHEN grouping(month) THEN 'time'
              ELSE 'outcome' END AS grain,
       bank_id, mode_id, device_id, hour_of_day, day_no, month, status, reason_id,
       count(*) AS n, count_if(is_failed) AS f,
       sum(amount) AS worth, sum(IF(is_failed, amount, NULL)) AS lost
FROM (SELECT *, status = 'FAILED' AS is_failed, hour(txn_time) AS hour_of_day,
             weekday(date(txn_time)) + 1 AS day_no
      FROM txns)
GROUP BY GROUPING SETS (
    (bank_id, mode_id, device_id, hour_of_day), (hour_of_day, day_no, month), (status, reason_id));

CACHE TABLE subtotals;

CREATE OR REPLACE TEMPORARY VIEW by_route AS SELECT * FROM subtotals WHERE grain = 'route';
CREATE OR REPLACE TEMPORARY VIEW by_time AS SELECT * FROM subtotals WHERE grain = 'time';
CREATE OR REPLACE TEMPORARY VIEW by_outcome AS SELECT * FROM subtotals WHERE grain = 'outcome';

-- name: status_summary
SELECT status, txns, percent_of(txns, everything) AS pct_of_total, total_amount
FROM (SELECT status, sum(n) AS txns, sum(sum(n)) OVER () AS everything,
             CAST(sum(worth) AS DECIMAL(22, 2)) AS total_amount
      FROM by_outcome GROUP BY status)
ORDER BY txns DESC, status;

-- name: failure_by_bank
SELECT bank_name, n AS total_txns, f AS failed_txns, percent_of(f, n) AS failure_rate_pct,
       CAST(lost AS DECIMAL(22, 2)) AS revenue_lost
FROM (SELECT bank_name, sum(n) AS n, sum(f) AS f, sum(lost) AS lost
      FROM by_route NATURAL JOIN banks GROUP BY ALL)
ORDER BY failure_rate_pct DESC, bank_name;

-- name: failure_by_mode
SELECT mode_name, n AS total_txns, percent_of(f, n) AS failure_rate_pct
FROM (SELECT mode_name, sum(n) AS n, sum(f) AS f
      FROM by_route NATURAL JOIN payment_modes GROUP BY ALL)
ORDER BY failure_rate_pct DESC, mode_name;

-- name: failure_by_device
SELECT device_type, os_version, n AS total_txns, percent_of(f, n) AS failure_rate_pct
FROM (SELECT device_type, os_version, sum(n) AS n, sum(f) AS f
      FROM by_route NATURAL JOIN devices GROUP BY ALL)
ORDER BY failure_rate_pct DESC, device_type, os_version NULLS LAST;

-- name: failure_by_hour
SELECT hour_of_day, n AS total_txns, percent_of(f, n) AS failure_rate_pct
FROM (SELECT hour_of_day, sum(n) AS n, sum(f) AS f FROM by_time GROUP BY ALL)
ORDER BY hour_of_day;

-- name: failure_by_hour_weekday
SELECT hour_of_day, elt(day_no, 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun') AS weekday,
       percent_of(f, n) AS failure_rate_pct
FROM (SELECT hour_of_day, day_no, sum(n) AS n, sum(f) AS f FROM by_time GROUP BY ALL)
ORDER BY hour_of_day, day_no;

-- name: worst_bank_mode
SELECT bank_name, mode_name, n AS total_txns, percent_of(f, n) AS failure_rate_pct
FROM (SELECT bank_name, mode_name, sum(n) AS n, sum(f) AS f
      FROM by_route NATURAL JOIN banks NATURAL JOIN payment_modes GROUP BY ALL)
WHERE n > :minimum
ORDER BY failure_rate_pct DESC, bank_name, mode_name LIMIT :top;

-- name: worst_bank_device
SELECT bank_name, device_type, os_version, n AS total_txns, percent_of(f, n) AS failure_rate_pct
FROM (SELECT bank_name, device_type, os_version, sum(n) AS n, sum(f) AS f
      FROM by_route NATURAL JOIN banks NATURAL JOIN devices GROUP BY ALL)
WHERE n > :minimum
ORDER BY failure_rate_pct DESC, bank_name, device_type, os_version NULLS LAST LIMIT :top;

-- name: segment_vs_rest
SELECT IF(inside, regexp_replace(:suspect, ' Bank$', '') || ' + Android + 12-3am',
          'Everything else') AS segment,
       n AS total_txns, percent_of(f, n) AS failure_rate_pct,
       CAST(lost AS DECIMAL(22, 2)) AS revenue_lost
FROM (SELECT bank_name <=> :suspect AND device_type <=> 'Android' AND hour_of_day < 3 AS inside,
             sum(n) AS n, sum(f) AS f, sum(lost) AS lost
      FROM by_route NATURAL JOIN banks NATURAL JOIN devices GROUP BY inside)
ORDER BY failure_rate_pct DESC, segment;

-- name: monthly_change
SELECT *, CAST(failure_rate_pct - prev_month_pct AS DECIMAL(5, 2)) AS change_pct_pts
FROM (SELECT *, lag(failure_rate_pct) OVER (ORDER BY month) AS prev_month_pct
      FROM (SELECT month, n AS total_txns, percent_of(f, n) AS failure_rate_pct
            FROM (SELECT month, sum(n) AS n, sum(f) AS f FROM by_time GROUP BY ALL)))
ORDER BY month;

-- name: reason_share
SELECT reason_text, occurrences, percent_of(occurrences, everything) AS pct_of_failures
FROM (SELECT reason_text, sum(f) AS occurrences, sum(sum(f)) OVER () AS everything
      FROM by_outcome NATURAL JOIN failure_reasons WHERE f > 0 GROUP BY reason_text)
ORDER BY occurrences DESC, reason_text;

UNCACHE TABLE subtotals;
