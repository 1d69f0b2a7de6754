-- Browse and follow totals over eight trailing windows ending 2017-04-01, both ends
-- included; window 0 is 2016-07-01..2017-04-01. Users with at least one non-null total.
WITH
actions AS (
    SELECT user_id,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_0,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-03-31' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_1,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-03-17' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_15,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-03-29' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_3,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-03-02' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_30,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-01-31' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_60,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-03-25' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_7,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-01-01' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_90,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_0,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-03-31' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_1,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-03-17' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_15,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-03-29' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_3,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-03-02' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_30,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-01-31' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_60,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-03-25' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_7,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-01-01' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_90
    FROM user_action
    WHERE a_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01'
    GROUP BY user_id
)
SELECT * FROM actions
WHERE coalesce(action_1_0, action_1_1, action_1_15, action_1_3, action_1_30, action_1_60, action_1_7, action_1_90,
               action_2_0, action_2_1, action_2_15, action_2_3, action_2_30, action_2_60, action_2_7, action_2_90) IS NOT NULL
