-- The five brand names on the most receipts scanned in November 2024.
SELECT name AS brand_name, count(DISTINCT receipt_id) AS receipt_count
FROM fact_receipt_item
JOIN dim_brand USING (brand_id)
WHERE receipt_id IN (SELECT receipt_id FROM fact_receipt WHERE scan_date_id BETWEEN 20241101 AND 20241200)
  AND 20241101 IN (SELECT date_id FROM dim_date)
GROUP BY ALL
ORDER BY receipt_count DESC, brand_name NULLS LAST
LIMIT 5
