-- Pairs of brands that share at least five receipts, with their lift.
WITH members AS (
    SELECT receipt_id, brand_id, count(*) OVER (PARTITION BY brand_id) AS baskets
    FROM fact_receipt_item
    WHERE receipt_id IS NOT NULL AND brand_id IS NOT NULL
    GROUP BY receipt_id, brand_id
)
SELECT a.brand_id AS brand_a, b.brand_id AS brand_b, count(*) AS pair_count,
       a.baskets AS count_a, b.baskets AS count_b,
       count(*) * (SELECT count(DISTINCT receipt_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a
JOIN members b ON a.receipt_id = b.receipt_id AND a.brand_id < b.brand_id
GROUP BY brand_a, brand_b, count_a, count_b
HAVING pair_count >= 5
