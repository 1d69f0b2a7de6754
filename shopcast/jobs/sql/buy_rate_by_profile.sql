-- Buy rate in 2017-04-01..2017-05-01 by age bucket, sex and membership level.
WITH buyers AS (
    SELECT DISTINCT user_id FROM user_order WHERE o_date BETWEEN DATE '2017-04-01' AND DATE '2017-05-01'
), profiles AS (
    SELECT user_id, sex, user_lv_cd,
           CASE WHEN age IS NULL THEN -1 WHEN age = 1 THEN 0 WHEN age < 16 THEN 1 WHEN age < 26 THEN 2
                WHEN age < 36 THEN 3 WHEN age < 46 THEN 4 WHEN age < 56 THEN 5 ELSE 6 END AS age_bucket
    FROM user_basic_info
)
SELECT p.age_bucket, p.sex, p.user_lv_cd,
       count(*) AS users,
       count(b.user_id) AS buyers,
       count(b.user_id) / count(*) AS buy_rate
FROM profiles p LEFT JOIN buyers b ON b.user_id = p.user_id
GROUP BY p.age_bucket, p.sex, p.user_lv_cd
