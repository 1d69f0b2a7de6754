WITH browsing AS (
    SELECT sku_id, CAST(sum(a_num) FILTER (a_type = 1) AS BIGINT) AS action_1,
           CAST(sum(a_num) FILTER (a_type = 2) AS BIGINT) AS action_2, count(DISTINCT user_id) AS action_users
    FROM user_action WHERE a_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01' GROUP BY sku_id
), sales AS (
    SELECT sku_id, count(*) AS order_lines, CAST(sum(o_sku_num) AS BIGINT) AS o_sku_sum, count(DISTINCT user_id) AS buyers
    FROM user_order WHERE o_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01' GROUP BY sku_id
), scores AS (
    SELECT sku_id, count(*) FILTER (score_level = 1) AS score_level_1, count(*) FILTER (score_level = 2) AS score_level_2,
           count(*) FILTER (score_level = 3) AS score_level_3
    FROM user_comment_score JOIN (SELECT DISTINCT o_id, sku_id FROM user_order) USING (o_id)
    WHERE CAST(comment_create_tm AS DATE) BETWEEN DATE '2016-07-01' AND DATE '2017-04-01'
    GROUP BY sku_id
)
SELECT sku_id, action_1, action_2, coalesce(action_users, 0) AS action_users, coalesce(order_lines, 0) AS order_lines,
       o_sku_sum, coalesce(buyers, 0) AS buyers, coalesce(score_level_1, 0) AS score_level_1,
       coalesce(score_level_2, 0) AS score_level_2, coalesce(score_level_3, 0) AS score_level_3
FROM browsing FULL JOIN sales USING (sku_id) LEFT JOIN scores USING (sku_id)
