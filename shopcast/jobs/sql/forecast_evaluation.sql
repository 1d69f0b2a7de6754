-- Per submitted list: rank-weighted hit score, date-accuracy score and their 0.4/0.6 blend
-- against profile users' first orders in 2017-05-01..2017-06-01.
WITH truth AS (
    SELECT user_id, min(o_date) AS true_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2017-05-01' AND DATE '2017-06-01'
      AND user_id IN (SELECT user_id FROM user_basic_info)
    GROUP BY user_id
), scored AS (
    SELECT s.submission_id,
           1.0 / (1.0 + ln(s.rank)) AS w,
           CASE WHEN t.true_date IS NOT NULL THEN 1 ELSE 0 END AS hit,
           CASE WHEN t.true_date IS NOT NULL AND s.pred_date IS NOT NULL
                THEN 10.0 / (10.0 + CAST(s.pred_date - t.true_date AS DOUBLE) * CAST(s.pred_date - t.true_date AS DOUBLE))
           END AS day_score
    FROM forecast_submission s
    LEFT JOIN truth t ON t.user_id = s.user_id
)
SELECT submission_id,
       sum(w * hit) / sum(w) AS user_score,
       avg(day_score) AS date_score,
       0.4 * (sum(w * hit) / sum(w)) + 0.6 * avg(day_score) AS score
FROM scored
GROUP BY submission_id
