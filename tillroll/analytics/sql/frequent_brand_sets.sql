-- Sets of three or more brands that are on at least five receipts and one in 2,000.
WITH RECURSIVE members AS (
    SELECT DISTINCT receipt_id, brand_id
    FROM fact_receipt_item
    WHERE receipt_id IS NOT NULL AND brand_id IS NOT NULL
),
baskets AS (SELECT count(DISTINCT receipt_id) AS total FROM members),
held(receipt_id, brand_ids) AS (
    SELECT receipt_id, [brand_id] FROM members
    UNION ALL
    SELECT receipt_id, list_append(brand_ids, brand_id)
    FROM held
    JOIN members USING (receipt_id)
    WHERE brand_id > brand_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY brand_ids, brand_id) >= (SELECT greatest(5, total / 2000) FROM baskets)
)
SELECT brand_ids, len(brand_ids)::INTEGER AS set_size, count(*) AS basket_count,
       count(*) / (SELECT total FROM baskets) AS support
FROM held
WHERE len(brand_ids) >= 3
GROUP BY brand_ids
