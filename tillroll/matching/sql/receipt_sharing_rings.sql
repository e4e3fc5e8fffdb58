-- Users connected by chains of shared paper receipts.
WITH RECURSIVE receipts AS (
    SELECT receipt_id, max(user_id) AS user_id, max(purchase_date_id) AS bought, max(total_spent) AS total,
           list_sort(list_distinct(list(barcode))) AS basket
    FROM fact_receipt
    JOIN fact_receipt_item USING (receipt_id)
    GROUP BY ALL
),
links AS (
    SELECT mine.receipt_id, mine.user_id, theirs.user_id AS other
    FROM receipts mine
    JOIN receipts theirs USING (bought, total, basket)
    WHERE mine.user_id <> theirs.user_id AND len(basket) >= 3
),
reached(user_id, other) AS (
    SELECT user_id, other FROM links
    UNION
    SELECT reached.user_id, links.other FROM reached JOIN links ON links.user_id = reached.other
)
SELECT user_id, min(reached.other) AS ring_id, count(DISTINCT reached.other) AS ring_size,
       count(DISTINCT receipt_id) AS shared_receipts
FROM reached
JOIN links USING (user_id)
GROUP BY ALL
