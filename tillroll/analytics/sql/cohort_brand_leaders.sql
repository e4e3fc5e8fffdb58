-- Each sign-up cohort's leading brand by spend and by transactions.
WITH cohorts AS (
    SELECT user_id, strftime(min(created_date), '%Y%m')::INTEGER AS cohort_month FROM dim_user GROUP BY ALL
),
figures AS (
    SELECT cohort_month, brand_id,
           sum(coalesce(final_price::DECIMAL(28,2) * quantity_purchased, 0)) AS total_spend,
           count(DISTINCT receipt_id) AS transaction_count
    FROM (SELECT DISTINCT receipt_id, cohort_month FROM fact_receipt JOIN cohorts USING (user_id))
    JOIN fact_receipt_item USING (receipt_id)
    WHERE brand_id IS NOT NULL AND cohort_month IS NOT NULL
    GROUP BY ALL
)
SELECT cohort_month, measure, brand_id, total_spend, transaction_count
FROM (SELECT *, unnest(['spend', 'transactions']) AS measure FROM figures)
QUALIFY row_number() OVER (
    PARTITION BY cohort_month, measure
    ORDER BY if(measure = 'spend', total_spend, transaction_count) DESC, brand_id
) = 1
