-- The distribution of item rows per receipt for each status.
WITH sizes AS (
    SELECT receipt.receipt_id, receipt_status, count(item.receipt_id) AS size
    FROM (SELECT DISTINCT receipt_id, receipt_status FROM fact_receipt WHERE receipt_id IS NOT NULL) receipt
    LEFT JOIN fact_receipt_item item ON item.receipt_id = receipt.receipt_id
    GROUP BY ALL
)
SELECT receipt_status, count(*) AS receipt_count, count(*) FILTER (size = 0) AS empty_receipts,
       avg(size) AS avg_items, median(size)::DOUBLE AS median_items, max(size) AS max_items
FROM sizes
GROUP BY ALL
