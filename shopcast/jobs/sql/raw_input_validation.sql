-- Failing-row counts per check for each raw feed, 25 rows.
SELECT 'user_basic_info' AS table_name, 'rows' AS "check", count(*) AS bad_rows FROM user_basic_info
UNION ALL SELECT 'user_basic_info', 'repeated_user_id', count(*) - count(DISTINCT user_id) FROM user_basic_info
UNION ALL SELECT 'user_basic_info', 'null_age', count(*) FILTER (WHERE age IS NULL) FROM user_basic_info
UNION ALL SELECT 'user_basic_info', 'null_sex', count(*) FILTER (WHERE sex IS NULL) FROM user_basic_info
UNION ALL SELECT 'user_basic_info', 'null_user_lv_cd', count(*) FILTER (WHERE user_lv_cd IS NULL) FROM user_basic_info
UNION ALL SELECT 'user_order', 'rows', count(*) FROM user_order
UNION ALL SELECT 'user_order', 'repeated_rows', (SELECT count(*) FROM user_order) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_order))
UNION ALL SELECT 'user_order', 'null_o_date', count(*) FILTER (WHERE o_date IS NULL) FROM user_order
UNION ALL SELECT 'user_order', 'null_o_area', count(*) FILTER (WHERE o_area IS NULL) FROM user_order
UNION ALL SELECT 'user_order', 'negative_o_area', count(*) FILTER (WHERE o_area < 0) FROM user_order
UNION ALL SELECT 'user_order', 'null_o_sku_num', count(*) FILTER (WHERE o_sku_num IS NULL) FROM user_order
UNION ALL SELECT 'user_order', 'unknown_user', count(*) FROM user_order o
          WHERE NOT EXISTS (SELECT 1 FROM user_basic_info u WHERE u.user_id = o.user_id)
UNION ALL SELECT 'user_action', 'rows', count(*) FROM user_action
UNION ALL SELECT 'user_action', 'repeated_rows', (SELECT count(*) FROM user_action) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_action))
UNION ALL SELECT 'user_action', 'null_a_date', count(*) FILTER (WHERE a_date IS NULL) FROM user_action
UNION ALL SELECT 'user_action', 'null_a_type', count(*) FILTER (WHERE a_type IS NULL) FROM user_action
UNION ALL SELECT 'user_action', 'other_a_type', count(*) FILTER (WHERE a_type IS NOT NULL AND a_type NOT IN (1, 2)) FROM user_action
UNION ALL SELECT 'user_action', 'null_a_num', count(*) FILTER (WHERE a_num IS NULL) FROM user_action
UNION ALL SELECT 'user_action', 'unknown_user', count(*) FROM user_action a
          WHERE NOT EXISTS (SELECT 1 FROM user_basic_info u WHERE u.user_id = a.user_id)
UNION ALL SELECT 'user_comment_score', 'rows', count(*) FROM user_comment_score
UNION ALL SELECT 'user_comment_score', 'repeated_rows', (SELECT count(*) FROM user_comment_score) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_comment_score))
UNION ALL SELECT 'user_comment_score', 'null_comment_create_tm', count(*) FILTER (WHERE comment_create_tm IS NULL) FROM user_comment_score
UNION ALL SELECT 'user_comment_score', 'null_score_level', count(*) FILTER (WHERE score_level IS NULL) FROM user_comment_score
UNION ALL SELECT 'user_comment_score', 'nonpositive_score_level', count(*) FILTER (WHERE score_level <= 0) FROM user_comment_score
UNION ALL SELECT 'user_comment_score', 'unknown_order', count(*) FROM user_comment_score c
          WHERE NOT EXISTS (SELECT 1 FROM user_order o WHERE o.o_id = c.o_id)
