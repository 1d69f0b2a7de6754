WITH days AS (
    SELECT user_id, a_date AS day FROM user_action WHERE a_date IS NOT NULL
    UNION
    SELECT user_id, o_date FROM user_order WHERE o_date IS NOT NULL
), marked AS (
    SELECT *, coalesce(date_diff('day', lag(day) OVER (PARTITION BY user_id ORDER BY day), day) > 14, TRUE) AS begins FROM days
), spells AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*) AS active_days
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY day) AS spell FROM marked)
    GROUP BY user_id, spell
)
SELECT s.user_id, first_day, last_day, active_days, count(DISTINCT o_id) AS orders, min(o_date) AS first_order_date
FROM spells s LEFT JOIN user_order o ON o.user_id = s.user_id AND o_date BETWEEN first_day AND last_day
GROUP BY s.user_id, first_day, last_day, active_days
