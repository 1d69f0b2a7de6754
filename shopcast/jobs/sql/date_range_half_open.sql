-- Actions of February 2017, end day excluded.
SELECT user_id, sku_id, a_date, a_num, a_type
FROM user_action
WHERE a_date >= DATE '2017-02-01' AND a_date < DATE '2017-03-01'
