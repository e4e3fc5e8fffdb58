-- The days that the calendar lacks between the first and last plausible date of any receipt.
WITH used AS (
    SELECT try_strptime(id::VARCHAR, '%Y%m%d') AS moment
    FROM (
        SELECT unnest([purchase_date_id, scan_date_id, finish_date_id, points_awarded_date_id]) AS id
        FROM fact_receipt
    )
    WHERE id BETWEEN 20000101 AND 20251231
),
days AS (SELECT unnest(generate_series(min(moment), max(moment), INTERVAL 1 DAY))::DATE AS wanted FROM used)
SELECT strftime(wanted, '%Y%m%d')::BIGINT AS date_id, wanted AS full_date,
       year(wanted)::INTEGER AS year, month(wanted)::INTEGER AS month, day(wanted)::INTEGER AS day,
       quarter(wanted)::INTEGER AS quarter, (dayofweek(wanted) + 1)::INTEGER AS day_of_week,
       isodow(wanted) >= 6 AS is_weekend
FROM days
ANTI JOIN dim_date ON dim_date.date_id = strftime(wanted, '%Y%m%d')::BIGINT
