-- Purchase flag and first day in 2017-04-01..2017-05-01 per profile user.
WITH firsts AS (
    SELECT user_id, min(o_date) AS earliest_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2017-04-01' AND DATE '2017-05-01'
    GROUP BY user_id
)
SELECT u.user_id, f.earliest_date, CAST(f.earliest_date IS NOT NULL AS INTEGER) AS bought
FROM user_basic_info u LEFT JOIN firsts f ON f.user_id = u.user_id
