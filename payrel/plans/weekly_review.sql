-- Each bank's seven days before :until, set against the seven days before those.
-- On a warehouse this opens one or two months, however long the history is.

-- name: banks
WITH fortnight AS (
    SELECT bank_id, amount, status <=> 'FAILED' AS is_failed,
           txn_time >= CAST(:until AS TIMESTAMP_NTZ) - INTERVAL 7 DAY AS is_recent
    FROM txns_between(CAST(:until AS TIMESTAMP_NTZ) - INTERVAL 14 DAY, :until)
),
weeks AS (
    SELECT bank_id,
           count_if(is_recent) AS total,
           count_if(is_recent AND is_failed) AS failed,
           sum(amount) FILTER (WHERE is_recent AND is_failed) AS lost,
           count_if(NOT is_recent) AS prev_total,
           count_if(NOT is_recent AND is_failed) AS prev_failed
    FROM fortnight
    GROUP BY bank_id
)
SELECT bank_name,
       total,
       CAST(try_divide(100.0 * failed, total) AS DECIMAL(5, 2)) AS failure_rate,
       CAST(coalesce(lost, 0) AS DECIMAL(22, 2)) AS revenue_lost,
       prev_total,
       CAST(try_divide(100.0 * prev_failed, prev_total) AS DECIMAL(5, 2)) AS prev_failure_rate,
       CAST(failure_rate - prev_failure_rate AS DECIMAL(5, 2)) AS change_pct_pts
FROM weeks JOIN banks USING (bank_id)
ORDER BY change_pct_pts DESC, bank_name;
