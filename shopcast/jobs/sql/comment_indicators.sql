-- One row per February 2017 comment with a 0/1 indicator per score level.
SELECT user_id,
       comment_create_tm,
       CAST(coalesce(score_level = -1, false) AS INTEGER) AS score_level_neg1,
       CAST(coalesce(score_level = 0, false) AS INTEGER) AS score_level_0,
       CAST(coalesce(score_level = 1, false) AS INTEGER) AS score_level_1,
       CAST(coalesce(score_level = 2, false) AS INTEGER) AS score_level_2,
       CAST(coalesce(score_level = 3, false) AS INTEGER) AS score_level_3
FROM user_comment_score
WHERE comment_create_tm >= TIMESTAMP '2017-02-01 00:00:00'
  AND comment_create_tm < TIMESTAMP '2017-03-01 00:00:00'
