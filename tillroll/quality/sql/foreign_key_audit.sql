-- Null and orphaned values of each foreign key.
WITH declared(child_table, child_column) AS (
    VALUES ('dim_brand', 'cpg_id'), ('fact_receipt', 'user_id'),
           ('fact_receipt', 'purchase_date_id'), ('fact_receipt', 'scan_date_id'),
           ('fact_receipt', 'finish_date_id'), ('fact_receipt', 'points_awarded_date_id'),
           ('fact_receipt_item', 'receipt_id'), ('fact_receipt_item', 'brand_id')
),
children(child_column, value, known) AS (
    SELECT 'cpg_id', cpg_id, cpg_id IN (SELECT cpg_id FROM dim_cpg) FROM dim_brand
    UNION ALL
    SELECT 'user_id', user_id, user_id IN (SELECT user_id FROM dim_user) FROM fact_receipt
    UNION ALL
    SELECT role, id::VARCHAR, id IN (SELECT date_id FROM dim_date)
    FROM fact_receipt
    UNPIVOT INCLUDE NULLS (id FOR role IN (purchase_date_id, scan_date_id, finish_date_id, points_awarded_date_id))
    UNION ALL
    SELECT 'receipt_id', receipt_id, receipt_id IN (SELECT receipt_id FROM fact_receipt) FROM fact_receipt_item
    UNION ALL
    SELECT 'brand_id', brand_id, brand_id IN (SELECT brand_id FROM dim_brand) FROM fact_receipt_item
)
SELECT child_table, declared.child_column,
       count(children.child_column) AS row_count,
       row_count - count(value) AS null_rows,
       count(value) FILTER (known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT value) FILTER (known IS NOT TRUE) AS orphan_values
FROM declared
LEFT JOIN children ON children.child_column = declared.child_column
GROUP BY child_table, declared.child_column
