-- The date ids in use that are no date, or that the calendar lacks, describes wrongly or repeats.
WITH uses AS (
    SELECT date_id, count(*) AS use_count,
           if(date_id >= 10000000, try_strptime(date_id::VARCHAR, '%Y%m%d')::DATE, NULL) AS meant
    FROM fact_receipt
    UNPIVOT (date_id FOR role IN (purchase_date_id, scan_date_id, finish_date_id, points_awarded_date_id))
    GROUP BY date_id
),
compared AS (
    SELECT uses.*, dim_date.date_id AS stored,
           (full_date = meant AND year = year(meant) AND month = month(meant) AND day = day(meant)
            AND quarter = quarter(meant) AND day_of_week = dayofweek(meant) + 1
            AND is_weekend = (isodow(meant) >= 6)) IS TRUE AS is_right
    FROM uses
    LEFT JOIN dim_date ON dim_date.date_id = uses.date_id
)
SELECT date_id,
       CASE WHEN meant IS NULL THEN 'not_a_date'
            WHEN count(stored) = 0 THEN 'missing'
            WHEN NOT bool_and(is_right) THEN 'wrong_values'
            WHEN count(stored) > 1 THEN 'repeated'
       END AS defect,
       use_count
FROM compared
GROUP BY date_id, meant, use_count
HAVING defect IS NOT NULL
