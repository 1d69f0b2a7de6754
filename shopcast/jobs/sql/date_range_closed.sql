-- Order lines dated 2016-07-01..2017-04-01, both ends included.
SELECT user_id, sku_id, o_id, o_date, o_area, o_sku_num
FROM user_order
WHERE o_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01'
