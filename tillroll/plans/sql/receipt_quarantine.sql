-- The checks that each receipt id fails.
WITH items AS (
    SELECT receipt_id, sum(final_price::DECIMAL(28,2) * quantity_purchased) AS total, count(barcode) AS barcodes
    FROM fact_receipt_item
    GROUP BY ALL
),
judged AS (
    SELECT receipt_id,
           user_id IS NULL OR purchase_date_id IS NULL OR total_spent IS NULL OR receipt_status IS NULL
               AS missing_value,
           user_id IS NOT NULL AND (user_id IN (SELECT user_id FROM dim_user)) IS NOT TRUE AS unknown_user,
           total_spent > 1000 AS high_spend,
           abs(total_spent - total) > 0.01 AS total_mismatch,
           purchased_item_count
               <> coalesce(barcodes, 0) * count(*) OVER (PARTITION BY receipt_id, purchased_item_count)
               AS count_mismatch,
           EXISTS (
               FROM dim_date bought
               JOIN dim_date scanned ON scanned.date_id = scan_date_id
               WHERE bought.date_id = purchase_date_id AND scanned.full_date - bought.full_date > 30
           ) AS late_scan
    FROM fact_receipt
    LEFT JOIN items USING (receipt_id)
    WHERE receipt_id IS NOT NULL
),
flags AS (
    SELECT receipt_id, count(*) > 1 AS repeated, bool_or(COLUMNS(* EXCLUDE (receipt_id)) IS TRUE)
    FROM judged
    GROUP BY receipt_id
)
SELECT *, NOT (repeated OR missing_value OR unknown_user OR high_spend OR total_mismatch OR count_mismatch
               OR late_scan) AS clean
FROM flags
