-- February 2017 quantities credited to their first date, totalled per user and date.
WITH firsts AS (
    SELECT user_id, o_sku_num, min(o_date) AS o_date
    FROM user_order
    WHERE o_date >= DATE '2017-02-01' AND o_date < DATE '2017-03-01' AND o_sku_num IS NOT NULL
    GROUP BY user_id, o_sku_num
)
SELECT user_id, o_date, CAST(sum(o_sku_num) AS BIGINT) AS o_sku_num
FROM firsts
GROUP BY user_id, o_date
