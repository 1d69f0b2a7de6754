-- February 2017 label days per profile user: days on which a quantity first appeared.
WITH days AS (
    SELECT DISTINCT user_id, o_date
    FROM (
        SELECT user_id, o_sku_num, min(o_date) AS o_date
        FROM user_order
        WHERE o_date >= DATE '2017-02-01' AND o_date < DATE '2017-03-01' AND o_sku_num IS NOT NULL
        GROUP BY user_id, o_sku_num
    )
)
SELECT u.user_id,
       d.o_date,
       CASE WHEN d.o_date IS NOT NULL THEN 1 END AS label,
       CAST(d.o_date - DATE '2017-02-01' AS INTEGER) AS day_offset
FROM user_basic_info u LEFT JOIN days d ON d.user_id = u.user_id
