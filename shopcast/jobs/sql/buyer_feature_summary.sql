-- Coverage and mean of each training-snapshot feature for buyers and non-buyers.
WITH snap AS (
{{training_snapshot}}
), cells AS (
    SELECT bought, feature, value
    FROM (SELECT bought, action_1_0, action_1_1, action_1_15, action_1_3, action_1_30, action_1_60, action_1_7, action_1_90, action_2_0, action_2_1, action_2_15, action_2_3, action_2_30, action_2_60, action_2_7, action_2_90, max_count, CAST(o_area AS BIGINT) AS o_area, o_sku_sum, score_level_1, score_level_2, score_level_3 FROM snap WHERE user_id IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (action_1_0, action_1_1, action_1_15, action_1_3, action_1_30, action_1_60, action_1_7, action_1_90, action_2_0, action_2_1, action_2_15, action_2_3, action_2_30, action_2_60, action_2_7, action_2_90, max_count, o_area, o_sku_sum, score_level_1, score_level_2, score_level_3))
)
SELECT bought, feature, count(*) AS users, count(value) AS non_null, avg(value) AS mean
FROM cells
GROUP BY bought, feature
