-- Missing values in the important columns of the user dimension.
SELECT count(*) FILTER (user_id IS NULL) AS null_user_id,
       count(*) FILTER (active IS NULL) AS null_active,
       count(*) FILTER (created_date IS NULL) AS null_created_date,
       count(*) FILTER (role IS NULL) AS null_role,
       count(*) FILTER (state IS NULL) AS null_state
FROM dim_user
