-- Per month start from 2016-05-01 to 2017-05-01: profile users, buyers in the following
-- month (both ends included) and the buy rate.
WITH cutoffs AS (
    SELECT CAST(d AS DATE) AS cutoff
    FROM generate_series(TIMESTAMP '2016-05-01', TIMESTAMP '2017-05-01', INTERVAL 1 MONTH) AS t(d)
), buyers AS (
    SELECT DISTINCT c.cutoff, o.user_id
    FROM cutoffs c
    JOIN user_order o ON o.o_date BETWEEN c.cutoff AND CAST(c.cutoff + INTERVAL 1 MONTH AS DATE)
), profiles AS (
    SELECT c.cutoff, u.user_id FROM cutoffs c CROSS JOIN user_basic_info u
)
SELECT p.cutoff, count(*) AS users, count(b.user_id) AS buyers, count(b.user_id) / count(*) AS buy_rate
FROM profiles p
LEFT JOIN buyers b ON b.cutoff = p.cutoff AND b.user_id = p.user_id
GROUP BY p.cutoff
