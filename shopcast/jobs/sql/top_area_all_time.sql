-- Most frequent non-null area per user over all orders, smallest code on ties.
WITH counts AS (
    SELECT user_id, o_area, count(o_area) AS n
    FROM user_order
    GROUP BY user_id, o_area
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, o_area ASC NULLS LAST) AS rn
    FROM counts
)
SELECT user_id, o_area FROM ranked WHERE rn = 1
