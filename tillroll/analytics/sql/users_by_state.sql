-- Users and their receipts by the state of their latest login.
WITH users AS (
    SELECT user_id, state
    FROM dim_user
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_login DESC NULLS LAST, state NULLS LAST) = 1
),
counted AS (
    SELECT user_id, state, count(DISTINCT receipt_id) AS receipts
    FROM users
    LEFT JOIN fact_receipt USING (user_id)
    GROUP BY ALL
)
SELECT state, count(*) AS user_count, count(*) / (SELECT count(*) FROM users) AS user_share,
       count(*) FILTER (receipts > 0) AS scanning_users, sum(receipts)::BIGINT AS receipt_count
FROM counted
GROUP BY state
