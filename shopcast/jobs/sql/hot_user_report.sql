-- Accounts making at least one percent of all action rows.
WITH n AS (
    SELECT count(*) AS total FROM user_action
), per_user AS (
    SELECT user_id, count(*) AS action_rows, CAST(sum(a_num) AS BIGINT) AS units,
           min(a_date) AS first_date, max(a_date) AS last_date
    FROM user_action
    GROUP BY user_id
)
SELECT p.user_id, p.action_rows, p.action_rows / n.total AS share, p.units, p.first_date, p.last_date,
       EXISTS (SELECT 1 FROM user_basic_info u WHERE u.user_id = p.user_id) AS has_profile
FROM per_user p, n
WHERE p.action_rows * 100 >= n.total
