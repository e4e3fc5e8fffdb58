-- Receipts whose stated item count differs from their pairs of a receipt row and an item with a barcode.
SELECT receipt_id, purchased_item_count, count(barcode) AS actual_item_count
FROM fact_receipt
LEFT JOIN fact_receipt_item USING (receipt_id)
GROUP BY ALL
HAVING actual_item_count <> purchased_item_count
