-- Per submitted list: rank-weighted share of rows naming a real buyer, and the hit count.
WITH truth AS (
    SELECT DISTINCT user_id
    FROM user_order
    WHERE o_date BETWEEN DATE '2017-05-01' AND DATE '2017-06-01'
      AND user_id IN (SELECT user_id FROM user_basic_info)
), scored AS (
    SELECT s.submission_id,
           1.0 / (1.0 + ln(s.rank)) AS w,
           CASE WHEN t.user_id IS NOT NULL THEN 1 ELSE 0 END AS hit
    FROM forecast_submission s
    LEFT JOIN truth t ON t.user_id = s.user_id
)
SELECT submission_id, sum(w * hit) / sum(w) AS user_score, CAST(sum(hit) AS BIGINT) AS hits
FROM scored
GROUP BY submission_id
