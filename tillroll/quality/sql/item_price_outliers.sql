-- Item rows priced more than ten times above or below their barcode's median.
SELECT receipt_id, barcode, final_price, median(final_price::DECIMAL(11,3)) OVER product AS median_price
FROM fact_receipt_item
WHERE barcode IS NOT NULL AND final_price > 0
WINDOW product AS (PARTITION BY barcode)
QUALIFY count(*) OVER product >= 5 AND final_price NOT BETWEEN median_price * 0.1 AND median_price * 10
