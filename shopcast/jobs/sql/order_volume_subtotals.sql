SELECT month, o_area, user_lv_cd,
       grouping(month) = 1 AS all_months, grouping(o_area) = 1 AS all_areas, grouping(user_lv_cd) = 1 AS all_levels,
       count(*) AS order_lines, CAST(sum(o_sku_num) AS BIGINT) AS units,
       count(DISTINCT o_id) AS orders, count(DISTINCT user_id) AS buyers
FROM (SELECT *, CAST(date_trunc('month', o_date) AS DATE) AS month FROM user_order WHERE o_date IS NOT NULL)
LEFT JOIN user_basic_info USING (user_id)
GROUP BY CUBE (month, o_area, user_lv_cd)
