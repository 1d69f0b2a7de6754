-- Monthly order volume per delivery area.
SELECT o_area,
       CAST(date_trunc('month', o_date) AS DATE) AS month,
       count(*) AS order_lines,
       CAST(sum(o_sku_num) AS BIGINT) AS units,
       count(DISTINCT o_id) AS orders,
       count(DISTINCT user_id) AS buyers
FROM user_order
WHERE o_date IS NOT NULL
GROUP BY 1, 2
