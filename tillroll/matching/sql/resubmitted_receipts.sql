-- Receipts equal to an earlier one in purchase date, total and set of at least three barcodes.
WITH receipts AS (
    SELECT receipt_id, max(user_id) AS user_id, max(purchase_date_id) AS bought, max(scan_date_id) AS scanned,
           max(total_spent) AS total, list_sort(list_distinct(list(barcode))) AS basket
    FROM fact_receipt
    JOIN fact_receipt_item USING (receipt_id)
    GROUP BY ALL
)
SELECT receipt_id, first(receipt_id) OVER paper AS original_receipt_id, count(*) OVER paper AS group_size,
       coalesce(user_id = first(user_id) OVER paper, false) AS same_user
FROM receipts
WHERE bought IS NOT NULL AND total IS NOT NULL AND len(basket) >= 3
WINDOW paper AS (
    PARTITION BY bought, total, basket ORDER BY scanned NULLS LAST, receipt_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY receipt_id <> original_receipt_id
