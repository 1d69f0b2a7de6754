-- Daily action volume per action type.
SELECT a_date, a_type,
       count(*) AS action_rows,
       CAST(sum(a_num) AS BIGINT) AS units,
       count(DISTINCT user_id) AS users
FROM user_action
WHERE a_date IS NOT NULL
GROUP BY a_date, a_type
