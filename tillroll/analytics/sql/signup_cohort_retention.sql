-- The share of each sign-up cohort that scans in each month from sign-up on.
WITH cohorts AS (
    SELECT user_id, date_trunc('month', min(created_date)) AS first_day,
           count(*) OVER (PARTITION BY first_day) AS cohort_size
    FROM dim_user
    WHERE user_id IS NOT NULL AND created_date IS NOT NULL
    GROUP BY user_id
)
SELECT strftime(first_day, '%Y%m')::INTEGER AS cohort_month,
       date_diff('month', first_day, try_strptime(scan_date_id::VARCHAR, '%Y%m%d'))::INTEGER AS months_since,
       cohort_size, count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM cohorts
JOIN fact_receipt USING (user_id)
WHERE scan_date_id BETWEEN 10000000 AND 99999999 AND months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
