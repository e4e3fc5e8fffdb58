-- Each user's points per award day, with a running balance.
WITH credits AS (
    FROM fact_receipt
    WHERE receipt_id IS NOT NULL AND user_id IS NOT NULL
      AND points_awarded_date_id IS NOT NULL AND points_earned IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY receipt_id ORDER BY points_awarded_date_id, points_earned DESC, user_id
    ) = 1
)
SELECT user_id, points_awarded_date_id, count(*) AS receipt_count, sum(points_earned) AS points,
       sum(points) OVER (PARTITION BY user_id ORDER BY points_awarded_date_id) AS balance
FROM credits
GROUP BY user_id, points_awarded_date_id
