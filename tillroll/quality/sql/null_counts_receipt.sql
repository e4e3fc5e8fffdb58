-- Missing values in the important columns of the receipt fact.
SELECT count(*) FILTER (receipt_id IS NULL) AS null_receipt_id,
       count(*) FILTER (user_id IS NULL) AS null_user_id,
       count(*) FILTER (purchase_date_id IS NULL) AS null_purchase_date_id,
       count(*) FILTER (total_spent IS NULL) AS null_total_spent,
       count(*) FILTER (receipt_status IS NULL) AS null_receipt_status
FROM fact_receipt
