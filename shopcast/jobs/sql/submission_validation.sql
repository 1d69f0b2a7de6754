-- Per submitted list: size, repeated users, missing and out-of-May dates, unknown users,
-- whether ranks run exactly 1..n, and the first and last predicted dates.
SELECT s.submission_id,
       count(*) AS n_rows,
       count(*) - count(DISTINCT s.user_id) AS repeated_user_rows,
       count(*) FILTER (WHERE s.pred_date IS NULL) AS null_pred_date,
       count(*) FILTER (WHERE s.pred_date IS NOT NULL
                          AND NOT (s.pred_date BETWEEN DATE '2017-05-01' AND DATE '2017-05-31')) AS outside_may,
       count(*) FILTER (WHERE u.user_id IS NULL) AS unknown_user,
       (count(DISTINCT s.rank) = count(*) AND min(s.rank) = 1 AND max(s.rank) = count(*)) AS ranks_contiguous,
       min(s.pred_date) AS first_pred_date,
       max(s.pred_date) AS last_pred_date
FROM forecast_submission s
LEFT JOIN (SELECT DISTINCT user_id FROM user_basic_info) u ON u.user_id = s.user_id
GROUP BY s.submission_id
