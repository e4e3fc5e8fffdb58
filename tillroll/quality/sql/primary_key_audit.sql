-- Null, repeated and conflicting keys in each table.
WITH keys(table_name, has_null, copies, variants) AS (
    SELECT 'dim_user', user_id IS NULL, count(*), count(DISTINCT t) FROM dim_user t GROUP BY user_id
    UNION ALL
    SELECT 'dim_cpg', cpg_id IS NULL, count(*), count(DISTINCT t) FROM dim_cpg t GROUP BY cpg_id
    UNION ALL
    SELECT 'dim_brand', brand_id IS NULL, count(*), count(DISTINCT t) FROM dim_brand t GROUP BY brand_id
    UNION ALL
    SELECT 'dim_date', date_id IS NULL, count(*), count(DISTINCT t) FROM dim_date t GROUP BY date_id
    UNION ALL
    SELECT 'fact_receipt', receipt_id IS NULL, count(*), count(DISTINCT t) FROM fact_receipt t GROUP BY receipt_id
    UNION ALL
    SELECT 'fact_receipt_item', receipt_id || brand_id || barcode IS NULL, count(*), count(DISTINCT t)
    FROM fact_receipt_item t
    GROUP BY receipt_id, brand_id, barcode
),
declared(table_name) AS (
    VALUES ('dim_user'), ('dim_cpg'), ('dim_brand'), ('dim_date'), ('fact_receipt'), ('fact_receipt_item')
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (NOT has_null AND copies > 1) AS repeated_keys,
       coalesce(sum(copies - 1) FILTER (NOT has_null), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (NOT has_null AND variants > 1) AS conflicting_keys
FROM declared
LEFT JOIN keys USING (table_name)
GROUP BY ALL
