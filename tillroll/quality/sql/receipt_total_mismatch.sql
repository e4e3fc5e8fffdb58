-- Receipt rows whose total is more than a cent from the sum of their items.
WITH sums AS (
    SELECT receipt_id, sum(final_price::DECIMAL(28,2) * quantity_purchased) AS calculated_total
    FROM fact_receipt_item
    GROUP BY ALL
)
SELECT receipt_id, total_spent, purchased_item_count, calculated_total
FROM fact_receipt
JOIN sums USING (receipt_id)
WHERE calculated_total NOT BETWEEN total_spent - 0.01 AND total_spent + 0.01
