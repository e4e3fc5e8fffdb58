-- Brands, receipts and spend by manufacturer and category, with subtotals and a total.
WITH brands AS (
    SELECT brand_id, min(cpg_id) AS cpg_id, min(category) AS category
    FROM dim_brand
    WHERE brand_id IS NOT NULL
    GROUP BY ALL
),
levels AS (
    SELECT CASE grouping(cpg_id, category) WHEN 0 THEN 'category' WHEN 1 THEN 'cpg' ELSE 'total' END AS level,
           cpg_id, category,
           count(DISTINCT brand_id) AS brand_count, count(DISTINCT receipt_id) AS receipt_count,
           coalesce(sum(final_price::DECIMAL(28,2) * quantity_purchased), 0) AS total_spend
    FROM brands
    LEFT JOIN fact_receipt_item USING (brand_id)
    GROUP BY ROLLUP (cpg_id, category)
)
SELECT level, cpg_id, category, cpg_name, brand_count, receipt_count, total_spend
FROM levels
LEFT JOIN (SELECT cpg_id, min(name) AS cpg_name FROM dim_cpg GROUP BY ALL) USING (cpg_id)
