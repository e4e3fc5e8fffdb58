-- Receipts scanned more than 30 calendar days after the purchase.
SELECT receipt_id, purchase_date, scan_date, (scan_date - purchase_date)::INTEGER AS days_difference
FROM fact_receipt
JOIN (SELECT date_id AS purchase_date_id, full_date AS purchase_date FROM dim_date) USING (purchase_date_id)
JOIN (SELECT date_id AS scan_date_id, full_date AS scan_date FROM dim_date) USING (scan_date_id)
WHERE days_difference > 30
ORDER BY days_difference DESC
