-- Per user and day: browse and follow units, order lines and ordered units.
WITH rows AS (
    SELECT user_id, a_date AS day,
           CASE WHEN a_type = 1 THEN a_num END AS a1,
           CASE WHEN a_type = 2 THEN a_num END AS a2,
           0 AS line, CAST(NULL AS INTEGER) AS qty
    FROM user_action WHERE a_date IS NOT NULL
    UNION ALL
    SELECT user_id, o_date, NULL, NULL, 1, o_sku_num
    FROM user_order WHERE o_date IS NOT NULL
)
SELECT user_id, day,
       CAST(sum(a1) AS BIGINT) AS action_1,
       CAST(sum(a2) AS BIGINT) AS action_2,
       CAST(sum(line) AS BIGINT) AS order_lines,
       CAST(sum(qty) AS BIGINT) AS o_sku_sum
FROM rows
GROUP BY user_id, day
