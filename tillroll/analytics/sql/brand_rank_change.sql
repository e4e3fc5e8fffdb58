-- The ranks in October and November 2024 of the brands that are among the first five in either.
WITH months(first_day) AS (VALUES (20241001), (20241101)),
counts AS (
    SELECT first_day, name, count(DISTINCT receipt_id) AS receipts
    FROM fact_receipt
    JOIN months ON scan_date_id BETWEEN first_day AND first_day + 99
    JOIN fact_receipt_item USING (receipt_id)
    JOIN dim_brand USING (brand_id)
    GROUP BY ALL
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY first_day ORDER BY receipts DESC, name NULLS LAST) AS place
    FROM counts
)
SELECT name AS brand_name,
       november.receipts AS current_receipt_count, november.place AS current_rank,
       october.receipts AS previous_receipt_count, october.place AS previous_rank,
       october.place - november.place AS rank_change
FROM (FROM places WHERE first_day = 20241101) november
JOIN (FROM places WHERE first_day = 20241001) october USING (name)
WHERE least(november.place, october.place) <= 5 AND 20241101 IN (SELECT date_id FROM dim_date)
ORDER BY current_rank
