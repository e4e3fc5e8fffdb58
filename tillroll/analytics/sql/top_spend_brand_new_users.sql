-- The brand name with the most spend among users created in the six months before the reporting time.
SELECT name AS brand_name, sum(final_price::DECIMAL(28,2) * quantity_purchased) AS total_spend
FROM dim_user
JOIN fact_receipt USING (user_id)
JOIN fact_receipt_item USING (receipt_id)
JOIN dim_brand USING (brand_id)
WHERE created_date >= TIMESTAMP '2024-05-21 06:00:00'
GROUP BY ALL
ORDER BY total_spend DESC NULLS FIRST, brand_name NULLS LAST
LIMIT 1
