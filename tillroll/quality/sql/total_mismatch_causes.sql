-- Total mismatches by the first cause that explains them to within a cent.
WITH sums AS (
    SELECT receipt_id,
           sum(final_price::DECIMAL(28,2) * quantity_purchased) AS calculated,
           sum(abs(final_price::DECIMAL(28,2) * quantity_purchased)) AS unsigned,
           sum(item_price::DECIMAL(28,2) * quantity_purchased) AS at_list_price,
           sum(final_price) AS one_of_each,
           bool_or(final_price IS NULL OR quantity_purchased IS NULL) AS has_unpriced
    FROM fact_receipt_item
    GROUP BY ALL
),
distinct_sums AS (
    SELECT receipt_id, sum(final_price::DECIMAL(28,2) * quantity_purchased) AS without_repeats
    FROM (SELECT DISTINCT * FROM fact_receipt_item)
    GROUP BY ALL
)
SELECT CASE WHEN abs(total_spent - without_repeats) <= 0.01 THEN 'repeated_item_rows'
            WHEN abs(total_spent + calculated) <= 0.01 THEN 'total_sign_flipped'
            WHEN abs(total_spent - calculated * 100) <= 0.01 THEN 'total_in_cents'
            WHEN abs(total_spent - unsigned) <= 0.01 THEN 'item_sign_flipped'
            WHEN abs(total_spent - at_list_price) <= 0.01 THEN 'list_prices_summed'
            WHEN abs(total_spent - one_of_each) <= 0.01 THEN 'quantities_ignored'
            WHEN has_unpriced THEN 'unpriced_items'
            ELSE 'unexplained'
       END AS cause,
       count(*) AS receipt_rows, sum(abs(total_spent - calculated)) AS total_difference
FROM fact_receipt
JOIN sums USING (receipt_id)
JOIN distinct_sums USING (receipt_id)
WHERE abs(total_spent - calculated) > 0.01
GROUP BY cause
