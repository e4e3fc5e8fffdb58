-- Control totals of the live and archived facts, for a cutoff of 1 November 2023.
WITH facts(table_name, receipt_id, value) AS (
    SELECT 'fact_receipt', receipt_id, total_spent FROM fact_receipt
    UNION ALL
    SELECT 'fact_receipt_item', receipt_id, final_price FROM fact_receipt_item
),
aged AS (SELECT receipt_id FROM fact_receipt GROUP BY ALL HAVING max(scan_date_id) < 20231101),
tiered AS (SELECT *, if(receipt_id IN (FROM aged), 'archive', 'live') AS tier, 1 AS present FROM facts),
outputs(table_name, tier) AS (
    VALUES ('fact_receipt', 'live'), ('fact_receipt', 'archive'),
           ('fact_receipt_item', 'live'), ('fact_receipt_item', 'archive')
)
SELECT table_name, tier, count(present) AS row_count, count(DISTINCT receipt_id) AS receipt_count,
       coalesce(sum(value), 0) AS amount
FROM outputs
LEFT JOIN tiered USING (table_name, tier)
GROUP BY ALL
