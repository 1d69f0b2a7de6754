-- Profile users who ordered in 2017-05-01..2017-06-01, with their first day.
SELECT o.user_id, min(o.o_date) AS true_date
FROM user_order o
WHERE o.o_date BETWEEN DATE '2017-05-01' AND DATE '2017-06-01'
  AND o.user_id IN (SELECT user_id FROM user_basic_info)
GROUP BY o.user_id
