-- The ten largest totals above 1,000.
SELECT receipt_id, user_id, total_spent
FROM fact_receipt
WHERE total_spent > 1000
ORDER BY total_spent DESC, receipt_id NULLS LAST, user_id NULLS LAST
LIMIT 10
