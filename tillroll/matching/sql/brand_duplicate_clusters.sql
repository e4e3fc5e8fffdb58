-- Brand ids connected by chains of shared codes, barcodes or names.
WITH RECURSIVE identifiers AS (
    SELECT brand_id, kind,
           translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM dim_brand
    UNPIVOT (value FOR kind IN (brand_code, barcode, name))
    WHERE brand_id IS NOT NULL AND folded <> ''
),
reached(brand_id, other) AS (
    SELECT brand_id, brand_id FROM dim_brand WHERE brand_id IS NOT NULL
    UNION
    SELECT reached.brand_id, theirs.brand_id
    FROM reached
    JOIN identifiers mine ON mine.brand_id = reached.other
    JOIN identifiers theirs USING (kind, folded)
)
SELECT reached.brand_id, min(other) AS canonical_brand_id, count(DISTINCT other) AS cluster_size,
       count(item.brand_id) AS cluster_items
FROM reached
LEFT JOIN fact_receipt_item item ON item.brand_id = other
GROUP BY ALL
