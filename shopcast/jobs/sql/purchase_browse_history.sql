WITH purchases AS (
    SELECT user_id, sku_id, o_date, CAST(sum(o_sku_num) AS BIGINT) AS o_sku_sum
    FROM user_order
    WHERE o_date IS NOT NULL
    GROUP BY user_id, sku_id, o_date
), prior AS (
    SELECT user_id, sku_id, o_date, max(a_date) AS last_action_date,
           CAST(sum(a_num) FILTER (a_type = 1) AS BIGINT) AS action_1,
           CAST(sum(a_num) FILTER (a_type = 2) AS BIGINT) AS action_2
    FROM purchases JOIN user_action USING (user_id, sku_id)
    WHERE date_diff('day', a_date, o_date) BETWEEN 0 AND 90
    GROUP BY user_id, sku_id, o_date
)
SELECT user_id, sku_id, o_date, o_sku_sum, last_action_date,
       CAST(date_diff('day', last_action_date, o_date) AS INTEGER) AS days_before, action_1, action_2
FROM purchases LEFT JOIN prior USING (user_id, sku_id, o_date)
