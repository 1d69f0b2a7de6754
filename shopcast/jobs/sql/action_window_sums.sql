-- Browse and follow totals over 2017-03-02..2017-04-01, both ends included.
SELECT user_id,
       CAST(sum(CASE WHEN a_type = 1 THEN a_num END) AS BIGINT) AS action_1_30,
       CAST(sum(CASE WHEN a_type = 2 THEN a_num END) AS BIGINT) AS action_2_30
FROM user_action
WHERE a_date BETWEEN DATE '2017-03-02' AND DATE '2017-04-01'
GROUP BY user_id
