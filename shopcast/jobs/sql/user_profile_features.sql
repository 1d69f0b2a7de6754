-- Age bucket, sex and membership level indicators per profile row.
WITH bucketed AS (
    SELECT user_id, sex, user_lv_cd,
           CASE WHEN age IS NULL THEN -1
                WHEN age = 1 THEN 0
                WHEN age < 16 THEN 1
                WHEN age < 26 THEN 2
                WHEN age < 36 THEN 3
                WHEN age < 46 THEN 4
                WHEN age < 56 THEN 5
                ELSE 6 END AS bucket
    FROM user_basic_info
)
SELECT user_id,
       CAST(bucket = -1 AS INTEGER) AS age_neg1,
       CAST(bucket = 0 AS INTEGER) AS age_0,
       CAST(bucket = 1 AS INTEGER) AS age_1,
       CAST(bucket = 2 AS INTEGER) AS age_2,
       CAST(bucket = 3 AS INTEGER) AS age_3,
       CAST(bucket = 4 AS INTEGER) AS age_4,
       CAST(bucket = 5 AS INTEGER) AS age_5,
       CAST(bucket = 6 AS INTEGER) AS age_6,
       CAST(coalesce(sex = 0, false) AS INTEGER) AS sex_0,
       CAST(coalesce(sex = 1, false) AS INTEGER) AS sex_1,
       CAST(coalesce(sex = 2, false) AS INTEGER) AS sex_2,
       CAST(coalesce(user_lv_cd = 1, false) AS INTEGER) AS user_lv_cd_1,
       CAST(coalesce(user_lv_cd = 2, false) AS INTEGER) AS user_lv_cd_2,
       CAST(coalesce(user_lv_cd = 3, false) AS INTEGER) AS user_lv_cd_3,
       CAST(coalesce(user_lv_cd = 4, false) AS INTEGER) AS user_lv_cd_4,
       CAST(coalesce(user_lv_cd = 5, false) AS INTEGER) AS user_lv_cd_5
FROM bucketed
