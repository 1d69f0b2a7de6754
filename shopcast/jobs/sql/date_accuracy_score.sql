-- Per submitted list: mean of 10 / (10 + d^2) over rows naming a real buyer with a date.
WITH truth AS (
    SELECT user_id, min(o_date) AS true_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2017-05-01' AND DATE '2017-06-01'
      AND user_id IN (SELECT user_id FROM user_basic_info)
    GROUP BY user_id
), scored AS (
    SELECT s.submission_id,
           CASE WHEN t.true_date IS NOT NULL AND s.pred_date IS NOT NULL
                THEN 10.0 / (10.0 + CAST(s.pred_date - t.true_date AS DOUBLE) * CAST(s.pred_date - t.true_date AS DOUBLE))
           END AS day_score
    FROM forecast_submission s
    LEFT JOIN truth t ON t.user_id = s.user_id
)
SELECT submission_id, avg(day_score) AS date_score, count(day_score) AS matched
FROM scored
GROUP BY submission_id
