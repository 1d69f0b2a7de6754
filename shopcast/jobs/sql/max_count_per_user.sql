-- (user, area) groups at the user's highest count over 2016-07-01..2017-04-01, ties kept.
WITH counts AS (
    SELECT user_id, o_area, count(o_area) AS n
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01'
    GROUP BY user_id, o_area
)
SELECT user_id, o_area, n
FROM (SELECT *, max(n) OVER (PARTITION BY user_id) AS best FROM counts)
WHERE n = best
