-- Each submitted prediction naming a real May 2017 buyer, with its day error and score.
WITH truth AS (
    SELECT user_id, min(o_date) AS true_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2017-05-01' AND DATE '2017-06-01'
      AND user_id IN (SELECT user_id FROM user_basic_info)
    GROUP BY user_id
)
SELECT s.submission_id, s.rank, s.user_id, s.pred_date, t.true_date,
       CAST(s.pred_date - t.true_date AS INTEGER) AS day_error,
       10.0 / (10.0 + CAST(s.pred_date - t.true_date AS DOUBLE) * CAST(s.pred_date - t.true_date AS DOUBLE)) AS score
FROM forecast_submission s
JOIN truth t ON t.user_id = s.user_id
WHERE s.pred_date IS NOT NULL
