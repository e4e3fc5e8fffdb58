-- Scan volume by quarter, month and day of the week, relative to the mean scan day.
WITH days AS (
    SELECT date_id, count(DISTINCT receipt_id) AS volume,
           min(quarter) AS quarter, min(month) AS month, min(day_of_week) AS day_of_week
    FROM fact_receipt
    JOIN dim_date ON date_id = scan_date_id
    WHERE receipt_id IS NOT NULL
    GROUP BY ALL
)
SELECT grain, period, count(*) AS day_count, sum(volume)::BIGINT AS receipt_count,
       avg(volume) / (SELECT avg(volume) FROM days) AS seasonal_index
FROM (
    SELECT volume, unnest(['quarter', 'month', 'day_of_week']) AS grain,
           unnest([quarter, month, day_of_week]) AS period
    FROM days
)
GROUP BY grain, period
