-- The brand name on the most receipts of users created in the six months before the reporting time.
SELECT name AS brand_name, count(DISTINCT receipt_id) AS transaction_count
FROM dim_user
JOIN fact_receipt USING (user_id)
JOIN fact_receipt_item USING (receipt_id)
JOIN dim_brand USING (brand_id)
WHERE created_date >= TIMESTAMP '2024-05-21 06:00:00'
GROUP BY ALL
ORDER BY transaction_count DESC, brand_name NULLS LAST
LIMIT 1
