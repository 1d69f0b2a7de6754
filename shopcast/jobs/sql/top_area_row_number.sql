-- Most frequent non-null area per user over 2016-07-01..2017-04-01, smallest code on ties (window form).
WITH counts AS (
    SELECT user_id, o_area, count(o_area) AS n
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01'
    GROUP BY user_id, o_area
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, o_area ASC NULLS LAST) AS rn
    FROM counts
)
SELECT user_id, o_area, n AS max_count FROM ranked WHERE rn = 1
