-- The number of item rows without a stored receipt.
SELECT count(*) AS orphaned_items FROM fact_receipt_item ANTI JOIN fact_receipt USING (receipt_id)
