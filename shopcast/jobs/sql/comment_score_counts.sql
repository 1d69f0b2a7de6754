-- Good, medium and bad comment counts per user over 2016-07-01..2017-04-01 by calendar date.
SELECT user_id,
       CAST(sum(CASE WHEN score_level = 1 THEN 1 END) AS BIGINT) AS score_level_1,
       CAST(sum(CASE WHEN score_level = 2 THEN 1 END) AS BIGINT) AS score_level_2,
       CAST(sum(CASE WHEN score_level = 3 THEN 1 END) AS BIGINT) AS score_level_3
FROM user_comment_score
WHERE CAST(comment_create_tm AS DATE) BETWEEN DATE '2016-07-01' AND DATE '2017-04-01'
  AND score_level > 0
GROUP BY user_id
