-- The days that each stage of processing takes, per status.
WITH days AS (SELECT date_id, min(full_date) AS full_date FROM dim_date GROUP BY ALL),
stages AS (
    SELECT receipt_status,
           unnest(['purchase_to_scan', 'scan_to_finish', 'finish_to_award']) AS stage,
           unnest([purchase_date_id, scan_date_id, finish_date_id]) AS from_id,
           unnest([scan_date_id, finish_date_id, points_awarded_date_id]) AS to_id
    FROM fact_receipt
),
lags AS (
    SELECT receipt_status, stage, later.full_date - earlier.full_date AS days,
           count(*) OVER (PARTITION BY receipt_status, stage ORDER BY days) AS not_above,
           count(*) OVER (PARTITION BY receipt_status, stage) AS total
    FROM stages
    JOIN days earlier ON earlier.date_id = from_id
    JOIN days later ON later.date_id = to_id
    WHERE earlier.full_date IS NOT NULL AND later.full_date IS NOT NULL
)
SELECT receipt_status, stage, count(*) AS lag_count,
       count(*) FILTER (days < 0) AS negative_count, count(*) FILTER (days > 30) AS over_30_count,
       avg(days) AS avg_days, (min(days) FILTER (not_above >= 0.95 * total))::INTEGER AS p95_days
FROM lags
GROUP BY ALL
