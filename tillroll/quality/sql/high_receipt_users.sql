-- Users paired with more than 1,000 receipt rows.
SELECT user_id, state, count(receipt_id) AS receipt_count
FROM fact_receipt
JOIN dim_user USING (user_id)
GROUP BY ALL
HAVING receipt_count > 1000
ORDER BY receipt_count DESC
