-- Days from 2017-04-01 to each profile user's first order in the label month, 30 if none.
WITH firsts AS (
    SELECT user_id, min(o_date) AS earliest_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2017-04-01' AND DATE '2017-05-01'
    GROUP BY user_id
)
SELECT u.user_id, CAST(coalesce(f.earliest_date - DATE '2017-04-01', 30) AS INTEGER) AS day_offset
FROM user_basic_info u LEFT JOIN firsts f ON f.user_id = u.user_id
