-- Units per user over 2016-07-01..2017-04-01, both ends included.
SELECT user_id, CAST(sum(o_sku_num) AS BIGINT) AS o_sku_sum
FROM user_order
WHERE o_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01'
GROUP BY user_id
