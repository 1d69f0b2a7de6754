-- Comment rows with a real score.
SELECT user_id, comment_create_tm, o_id, score_level
FROM user_comment_score
WHERE score_level > 0
