-- Zero-filled per-type action table for February 2017, end day excluded: units for
-- types 1 and 2, row counts for types 0, 3 and 4.
SELECT user_id,
       CAST(count(CASE WHEN a_type = 0 THEN 1 END) AS BIGINT) AS action_0,
       CAST(coalesce(sum(CASE WHEN a_type = 1 THEN coalesce(a_num, 0) END), 0) AS BIGINT) AS action_1,
       CAST(coalesce(sum(CASE WHEN a_type = 2 THEN coalesce(a_num, 0) END), 0) AS BIGINT) AS action_2,
       CAST(count(CASE WHEN a_type = 3 THEN 1 END) AS BIGINT) AS action_3,
       CAST(count(CASE WHEN a_type = 4 THEN 1 END) AS BIGINT) AS action_4
FROM user_action
WHERE a_date >= DATE '2017-02-01' AND a_date < DATE '2017-03-01'
GROUP BY user_id
