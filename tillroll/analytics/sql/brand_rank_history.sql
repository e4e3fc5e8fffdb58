-- Each month's first five brand names, with their rank one month earlier.
WITH counts AS (
    SELECT date_trunc('month', try_strptime(scan_date_id::VARCHAR, '%Y%m%d')) AS first_day,
           name, count(DISTINCT receipt_id) AS receipts
    FROM fact_receipt
    JOIN fact_receipt_item USING (receipt_id)
    JOIN dim_brand USING (brand_id)
    WHERE scan_date_id BETWEEN 10000000 AND 99999999 AND first_day IS NOT NULL
    GROUP BY ALL
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY first_day ORDER BY receipts DESC, name NULLS LAST) AS place
    FROM counts
)
SELECT strftime(later.first_day, '%Y%m')::INTEGER AS scan_month, later.place AS brand_rank,
       later.name AS brand_name, later.receipts AS receipt_count,
       earlier.place AS previous_rank, earlier.place - later.place AS rank_change
FROM places later
LEFT JOIN places earlier
       ON earlier.name = later.name AND earlier.first_day = later.first_day - INTERVAL 1 MONTH
WHERE later.place <= 5
