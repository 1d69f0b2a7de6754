-- Purchase flag and first day in 2017-04-01..2017-05-01 per profile user, plus one
-- NULL-keyed row for orders by ids missing from the profiles.
WITH firsts AS (
    SELECT user_id, min(o_date) AS earliest_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2017-04-01' AND DATE '2017-05-01'
    GROUP BY user_id
), base AS (
    SELECT u.user_id, f.earliest_date
    FROM user_basic_info u LEFT JOIN firsts f ON f.user_id = u.user_id
    UNION ALL
    SELECT CAST(NULL AS BIGINT), min(f.earliest_date)
    FROM firsts f
    WHERE NOT EXISTS (SELECT 1 FROM user_basic_info u WHERE u.user_id = f.user_id)
    HAVING count(*) > 0
)
SELECT user_id, earliest_date, CAST(earliest_date IS NOT NULL AS INTEGER) AS bought
FROM base
