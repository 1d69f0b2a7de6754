WITH truth AS (
    SELECT user_id, rank() OVER (ORDER BY min(o_date)) AS first_rank, count(*) OVER (ORDER BY min(o_date)) AS last_rank
    FROM user_order
    WHERE o_date BETWEEN DATE '2017-05-01' AND DATE '2017-06-01' AND user_id IN (SELECT user_id FROM user_basic_info)
    GROUP BY user_id
), scored AS (
    SELECT submission_id, 1 / (1 + ln(rank)) AS w, CAST(coalesce(rank BETWEEN first_rank AND last_rank, FALSE) AS BIGINT) AS hit
    FROM forecast_submission LEFT JOIN truth USING (user_id)
    WHERE rank >= 1
)
SELECT submission_id, sum(w * hit) / sum(w) AS user_score, CAST(sum(hit) AS BIGINT) AS hits
FROM scored
GROUP BY submission_id
