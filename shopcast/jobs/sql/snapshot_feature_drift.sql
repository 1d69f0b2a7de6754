-- Coverage and mean of each feature in the training and the scoring snapshot.
WITH train AS (
{{training_snapshot}}
), score AS (
{{scoring_feature_snapshot}}
), train_cells AS (
    SELECT feature, value
    FROM (SELECT action_1_0, action_1_1, action_1_15, action_1_3, action_1_30, action_1_60, action_1_7, action_1_90, action_2_0, action_2_1, action_2_15, action_2_3, action_2_30, action_2_60, action_2_7, action_2_90, max_count, CAST(o_area AS BIGINT) AS o_area, o_sku_sum, score_level_1, score_level_2, score_level_3 FROM train WHERE user_id IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (action_1_0, action_1_1, action_1_15, action_1_3, action_1_30, action_1_60, action_1_7, action_1_90, action_2_0, action_2_1, action_2_15, action_2_3, action_2_30, action_2_60, action_2_7, action_2_90, max_count, o_area, o_sku_sum, score_level_1, score_level_2, score_level_3))
), score_cells AS (
    SELECT feature, value
    FROM (SELECT action_1_0, action_1_1, action_1_15, action_1_3, action_1_30, action_1_60, action_1_7, action_1_90, action_2_0, action_2_1, action_2_15, action_2_3, action_2_30, action_2_60, action_2_7, action_2_90, max_count, CAST(o_area AS BIGINT) AS o_area, o_sku_sum, score_level_1, score_level_2, score_level_3 FROM score)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (action_1_0, action_1_1, action_1_15, action_1_3, action_1_30, action_1_60, action_1_7, action_1_90, action_2_0, action_2_1, action_2_15, action_2_3, action_2_30, action_2_60, action_2_7, action_2_90, max_count, o_area, o_sku_sum, score_level_1, score_level_2, score_level_3))
), t AS (
    SELECT feature, count(value) AS train_non_null, avg(value) AS train_mean FROM train_cells GROUP BY feature
), s AS (
    SELECT feature, count(value) AS score_non_null, avg(value) AS score_mean FROM score_cells GROUP BY feature
)
SELECT t.feature, t.train_non_null, t.train_mean, s.score_non_null, s.score_mean, s.score_mean - t.train_mean AS mean_shift
FROM t JOIN s ON s.feature = t.feature
