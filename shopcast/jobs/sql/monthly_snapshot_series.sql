-- Training snapshots at each month start from 2016-10-01 to 2017-05-01, stacked,
-- without the orphan-order row.
(
WITH label_orders AS (
    SELECT user_id, min(o_date) AS earliest_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-10-01' AND DATE '2016-11-01'
    GROUP BY user_id
),
base AS (
    SELECT u.user_id, l.earliest_date
    FROM user_basic_info u
    LEFT JOIN label_orders l ON l.user_id = u.user_id
),
comments AS (
    SELECT user_id,
        CAST(sum(CASE WHEN score_level = 1 THEN 1 END) AS BIGINT) AS score_level_1,
        CAST(sum(CASE WHEN score_level = 2 THEN 1 END) AS BIGINT) AS score_level_2,
        CAST(sum(CASE WHEN score_level = 3 THEN 1 END) AS BIGINT) AS score_level_3
    FROM user_comment_score
    WHERE CAST(comment_create_tm AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2016-10-01' AND score_level > 0
    GROUP BY user_id
),
order_units AS (
    SELECT user_id, CAST(sum(o_sku_num) AS BIGINT) AS o_sku_sum
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-01-01' AND DATE '2016-10-01'
    GROUP BY user_id
),
area_counts AS (
    SELECT user_id, o_area, count(o_area) AS n
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-01-01' AND DATE '2016-10-01'
    GROUP BY user_id, o_area
),
top_area AS (
    SELECT user_id, o_area, n AS max_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, o_area ASC NULLS LAST) AS rn
        FROM area_counts
    )
    WHERE rn = 1
),
actions AS (
    SELECT user_id,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-01-01' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_1_0,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-09-30' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_1_1,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-09-16' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_1_15,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-09-28' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_1_3,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-09-01' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_1_30,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-08-02' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_1_60,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-09-24' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_1_7,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-07-03' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_1_90,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-01-01' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_2_0,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-09-30' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_2_1,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-09-16' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_2_15,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-09-28' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_2_3,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-09-01' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_2_30,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-08-02' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_2_60,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-09-24' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_2_7,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-07-03' AND DATE '2016-10-01' THEN a_num END) AS BIGINT) AS action_2_90
    FROM user_action
    WHERE a_date BETWEEN DATE '2016-01-01' AND DATE '2016-10-01'
    GROUP BY user_id
)
SELECT DATE '2016-10-01' AS cutoff,
       b.user_id,
       b.earliest_date,
       CAST(b.earliest_date IS NOT NULL AS INTEGER) AS bought,
       a.action_1_0,
       a.action_1_1,
       a.action_1_15,
       a.action_1_3,
       a.action_1_30,
       a.action_1_60,
       a.action_1_7,
       a.action_1_90,
       a.action_2_0,
       a.action_2_1,
       a.action_2_15,
       a.action_2_3,
       a.action_2_30,
       a.action_2_60,
       a.action_2_7,
       a.action_2_90,
       t.max_count,
       t.o_area,
       o.o_sku_sum,
       c.score_level_1,
       c.score_level_2,
       c.score_level_3
FROM base b
LEFT JOIN comments c ON c.user_id = b.user_id
LEFT JOIN order_units o ON o.user_id = b.user_id
LEFT JOIN top_area t ON t.user_id = b.user_id
LEFT JOIN actions a ON a.user_id = b.user_id
)
UNION ALL
(
WITH label_orders AS (
    SELECT user_id, min(o_date) AS earliest_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-11-01' AND DATE '2016-12-01'
    GROUP BY user_id
),
base AS (
    SELECT u.user_id, l.earliest_date
    FROM user_basic_info u
    LEFT JOIN label_orders l ON l.user_id = u.user_id
),
comments AS (
    SELECT user_id,
        CAST(sum(CASE WHEN score_level = 1 THEN 1 END) AS BIGINT) AS score_level_1,
        CAST(sum(CASE WHEN score_level = 2 THEN 1 END) AS BIGINT) AS score_level_2,
        CAST(sum(CASE WHEN score_level = 3 THEN 1 END) AS BIGINT) AS score_level_3
    FROM user_comment_score
    WHERE CAST(comment_create_tm AS DATE) BETWEEN DATE '2016-02-01' AND DATE '2016-11-01' AND score_level > 0
    GROUP BY user_id
),
order_units AS (
    SELECT user_id, CAST(sum(o_sku_num) AS BIGINT) AS o_sku_sum
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-02-01' AND DATE '2016-11-01'
    GROUP BY user_id
),
area_counts AS (
    SELECT user_id, o_area, count(o_area) AS n
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-02-01' AND DATE '2016-11-01'
    GROUP BY user_id, o_area
),
top_area AS (
    SELECT user_id, o_area, n AS max_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, o_area ASC NULLS LAST) AS rn
        FROM area_counts
    )
    WHERE rn = 1
),
actions AS (
    SELECT user_id,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-02-01' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_1_0,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-10-31' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_1_1,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-10-17' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_1_15,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-10-29' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_1_3,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-10-02' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_1_30,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-09-02' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_1_60,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-10-25' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_1_7,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-08-03' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_1_90,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-02-01' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_2_0,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-10-31' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_2_1,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-10-17' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_2_15,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-10-29' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_2_3,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-10-02' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_2_30,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-09-02' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_2_60,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-10-25' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_2_7,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-08-03' AND DATE '2016-11-01' THEN a_num END) AS BIGINT) AS action_2_90
    FROM user_action
    WHERE a_date BETWEEN DATE '2016-02-01' AND DATE '2016-11-01'
    GROUP BY user_id
)
SELECT DATE '2016-11-01' AS cutoff,
       b.user_id,
       b.earliest_date,
       CAST(b.earliest_date IS NOT NULL AS INTEGER) AS bought,
       a.action_1_0,
       a.action_1_1,
       a.action_1_15,
       a.action_1_3,
       a.action_1_30,
       a.action_1_60,
       a.action_1_7,
       a.action_1_90,
       a.action_2_0,
       a.action_2_1,
       a.action_2_15,
       a.action_2_3,
       a.action_2_30,
       a.action_2_60,
       a.action_2_7,
       a.action_2_90,
       t.max_count,
       t.o_area,
       o.o_sku_sum,
       c.score_level_1,
       c.score_level_2,
       c.score_level_3
FROM base b
LEFT JOIN comments c ON c.user_id = b.user_id
LEFT JOIN order_units o ON o.user_id = b.user_id
LEFT JOIN top_area t ON t.user_id = b.user_id
LEFT JOIN actions a ON a.user_id = b.user_id
)
UNION ALL
(
WITH label_orders AS (
    SELECT user_id, min(o_date) AS earliest_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-12-01' AND DATE '2017-01-01'
    GROUP BY user_id
),
base AS (
    SELECT u.user_id, l.earliest_date
    FROM user_basic_info u
    LEFT JOIN label_orders l ON l.user_id = u.user_id
),
comments AS (
    SELECT user_id,
        CAST(sum(CASE WHEN score_level = 1 THEN 1 END) AS BIGINT) AS score_level_1,
        CAST(sum(CASE WHEN score_level = 2 THEN 1 END) AS BIGINT) AS score_level_2,
        CAST(sum(CASE WHEN score_level = 3 THEN 1 END) AS BIGINT) AS score_level_3
    FROM user_comment_score
    WHERE CAST(comment_create_tm AS DATE) BETWEEN DATE '2016-03-01' AND DATE '2016-12-01' AND score_level > 0
    GROUP BY user_id
),
order_units AS (
    SELECT user_id, CAST(sum(o_sku_num) AS BIGINT) AS o_sku_sum
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-03-01' AND DATE '2016-12-01'
    GROUP BY user_id
),
area_counts AS (
    SELECT user_id, o_area, count(o_area) AS n
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-03-01' AND DATE '2016-12-01'
    GROUP BY user_id, o_area
),
top_area AS (
    SELECT user_id, o_area, n AS max_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, o_area ASC NULLS LAST) AS rn
        FROM area_counts
    )
    WHERE rn = 1
),
actions AS (
    SELECT user_id,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-03-01' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_1_0,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-11-30' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_1_1,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-11-16' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_1_15,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-11-28' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_1_3,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-11-01' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_1_30,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-10-02' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_1_60,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-11-24' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_1_7,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-09-02' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_1_90,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-03-01' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_2_0,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-11-30' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_2_1,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-11-16' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_2_15,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-11-28' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_2_3,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-11-01' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_2_30,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-10-02' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_2_60,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-11-24' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_2_7,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-09-02' AND DATE '2016-12-01' THEN a_num END) AS BIGINT) AS action_2_90
    FROM user_action
    WHERE a_date BETWEEN DATE '2016-03-01' AND DATE '2016-12-01'
    GROUP BY user_id
)
SELECT DATE '2016-12-01' AS cutoff,
       b.user_id,
       b.earliest_date,
       CAST(b.earliest_date IS NOT NULL AS INTEGER) AS bought,
       a.action_1_0,
       a.action_1_1,
       a.action_1_15,
       a.action_1_3,
       a.action_1_30,
       a.action_1_60,
       a.action_1_7,
       a.action_1_90,
       a.action_2_0,
       a.action_2_1,
       a.action_2_15,
       a.action_2_3,
       a.action_2_30,
       a.action_2_60,
       a.action_2_7,
       a.action_2_90,
       t.max_count,
       t.o_area,
       o.o_sku_sum,
       c.score_level_1,
       c.score_level_2,
       c.score_level_3
FROM base b
LEFT JOIN comments c ON c.user_id = b.user_id
LEFT JOIN order_units o ON o.user_id = b.user_id
LEFT JOIN top_area t ON t.user_id = b.user_id
LEFT JOIN actions a ON a.user_id = b.user_id
)
UNION ALL
(
WITH label_orders AS (
    SELECT user_id, min(o_date) AS earliest_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2017-01-01' AND DATE '2017-02-01'
    GROUP BY user_id
),
base AS (
    SELECT u.user_id, l.earliest_date
    FROM user_basic_info u
    LEFT JOIN label_orders l ON l.user_id = u.user_id
),
comments AS (
    SELECT user_id,
        CAST(sum(CASE WHEN score_level = 1 THEN 1 END) AS BIGINT) AS score_level_1,
        CAST(sum(CASE WHEN score_level = 2 THEN 1 END) AS BIGINT) AS score_level_2,
        CAST(sum(CASE WHEN score_level = 3 THEN 1 END) AS BIGINT) AS score_level_3
    FROM user_comment_score
    WHERE CAST(comment_create_tm AS DATE) BETWEEN DATE '2016-04-01' AND DATE '2017-01-01' AND score_level > 0
    GROUP BY user_id
),
order_units AS (
    SELECT user_id, CAST(sum(o_sku_num) AS BIGINT) AS o_sku_sum
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-04-01' AND DATE '2017-01-01'
    GROUP BY user_id
),
area_counts AS (
    SELECT user_id, o_area, count(o_area) AS n
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-04-01' AND DATE '2017-01-01'
    GROUP BY user_id, o_area
),
top_area AS (
    SELECT user_id, o_area, n AS max_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, o_area ASC NULLS LAST) AS rn
        FROM area_counts
    )
    WHERE rn = 1
),
actions AS (
    SELECT user_id,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-04-01' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_1_0,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-12-31' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_1_1,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-12-17' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_1_15,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-12-29' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_1_3,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-12-02' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_1_30,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-11-02' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_1_60,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-12-25' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_1_7,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-10-03' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_1_90,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-04-01' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_2_0,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-12-31' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_2_1,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-12-17' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_2_15,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-12-29' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_2_3,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-12-02' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_2_30,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-11-02' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_2_60,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-12-25' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_2_7,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-10-03' AND DATE '2017-01-01' THEN a_num END) AS BIGINT) AS action_2_90
    FROM user_action
    WHERE a_date BETWEEN DATE '2016-04-01' AND DATE '2017-01-01'
    GROUP BY user_id
)
SELECT DATE '2017-01-01' AS cutoff,
       b.user_id,
       b.earliest_date,
       CAST(b.earliest_date IS NOT NULL AS INTEGER) AS bought,
       a.action_1_0,
       a.action_1_1,
       a.action_1_15,
       a.action_1_3,
       a.action_1_30,
       a.action_1_60,
       a.action_1_7,
       a.action_1_90,
       a.action_2_0,
       a.action_2_1,
       a.action_2_15,
       a.action_2_3,
       a.action_2_30,
       a.action_2_60,
       a.action_2_7,
       a.action_2_90,
       t.max_count,
       t.o_area,
       o.o_sku_sum,
       c.score_level_1,
       c.score_level_2,
       c.score_level_3
FROM base b
LEFT JOIN comments c ON c.user_id = b.user_id
LEFT JOIN order_units o ON o.user_id = b.user_id
LEFT JOIN top_area t ON t.user_id = b.user_id
LEFT JOIN actions a ON a.user_id = b.user_id
)
UNION ALL
(
WITH label_orders AS (
    SELECT user_id, min(o_date) AS earliest_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2017-02-01' AND DATE '2017-03-01'
    GROUP BY user_id
),
base AS (
    SELECT u.user_id, l.earliest_date
    FROM user_basic_info u
    LEFT JOIN label_orders l ON l.user_id = u.user_id
),
comments AS (
    SELECT user_id,
        CAST(sum(CASE WHEN score_level = 1 THEN 1 END) AS BIGINT) AS score_level_1,
        CAST(sum(CASE WHEN score_level = 2 THEN 1 END) AS BIGINT) AS score_level_2,
        CAST(sum(CASE WHEN score_level = 3 THEN 1 END) AS BIGINT) AS score_level_3
    FROM user_comment_score
    WHERE CAST(comment_create_tm AS DATE) BETWEEN DATE '2016-05-01' AND DATE '2017-02-01' AND score_level > 0
    GROUP BY user_id
),
order_units AS (
    SELECT user_id, CAST(sum(o_sku_num) AS BIGINT) AS o_sku_sum
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-05-01' AND DATE '2017-02-01'
    GROUP BY user_id
),
area_counts AS (
    SELECT user_id, o_area, count(o_area) AS n
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-05-01' AND DATE '2017-02-01'
    GROUP BY user_id, o_area
),
top_area AS (
    SELECT user_id, o_area, n AS max_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, o_area ASC NULLS LAST) AS rn
        FROM area_counts
    )
    WHERE rn = 1
),
actions AS (
    SELECT user_id,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-05-01' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_1_0,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-01-31' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_1_1,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-01-17' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_1_15,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-01-29' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_1_3,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-01-02' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_1_30,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-12-03' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_1_60,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-01-25' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_1_7,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-11-03' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_1_90,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-05-01' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_2_0,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-01-31' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_2_1,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-01-17' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_2_15,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-01-29' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_2_3,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-01-02' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_2_30,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-12-03' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_2_60,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-01-25' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_2_7,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-11-03' AND DATE '2017-02-01' THEN a_num END) AS BIGINT) AS action_2_90
    FROM user_action
    WHERE a_date BETWEEN DATE '2016-05-01' AND DATE '2017-02-01'
    GROUP BY user_id
)
SELECT DATE '2017-02-01' AS cutoff,
       b.user_id,
       b.earliest_date,
       CAST(b.earliest_date IS NOT NULL AS INTEGER) AS bought,
       a.action_1_0,
       a.action_1_1,
       a.action_1_15,
       a.action_1_3,
       a.action_1_30,
       a.action_1_60,
       a.action_1_7,
       a.action_1_90,
       a.action_2_0,
       a.action_2_1,
       a.action_2_15,
       a.action_2_3,
       a.action_2_30,
       a.action_2_60,
       a.action_2_7,
       a.action_2_90,
       t.max_count,
       t.o_area,
       o.o_sku_sum,
       c.score_level_1,
       c.score_level_2,
       c.score_level_3
FROM base b
LEFT JOIN comments c ON c.user_id = b.user_id
LEFT JOIN order_units o ON o.user_id = b.user_id
LEFT JOIN top_area t ON t.user_id = b.user_id
LEFT JOIN actions a ON a.user_id = b.user_id
)
UNION ALL
(
WITH label_orders AS (
    SELECT user_id, min(o_date) AS earliest_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2017-03-01' AND DATE '2017-04-01'
    GROUP BY user_id
),
base AS (
    SELECT u.user_id, l.earliest_date
    FROM user_basic_info u
    LEFT JOIN label_orders l ON l.user_id = u.user_id
),
comments AS (
    SELECT user_id,
        CAST(sum(CASE WHEN score_level = 1 THEN 1 END) AS BIGINT) AS score_level_1,
        CAST(sum(CASE WHEN score_level = 2 THEN 1 END) AS BIGINT) AS score_level_2,
        CAST(sum(CASE WHEN score_level = 3 THEN 1 END) AS BIGINT) AS score_level_3
    FROM user_comment_score
    WHERE CAST(comment_create_tm AS DATE) BETWEEN DATE '2016-06-01' AND DATE '2017-03-01' AND score_level > 0
    GROUP BY user_id
),
order_units AS (
    SELECT user_id, CAST(sum(o_sku_num) AS BIGINT) AS o_sku_sum
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-06-01' AND DATE '2017-03-01'
    GROUP BY user_id
),
area_counts AS (
    SELECT user_id, o_area, count(o_area) AS n
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-06-01' AND DATE '2017-03-01'
    GROUP BY user_id, o_area
),
top_area AS (
    SELECT user_id, o_area, n AS max_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, o_area ASC NULLS LAST) AS rn
        FROM area_counts
    )
    WHERE rn = 1
),
actions AS (
    SELECT user_id,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-06-01' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_1_0,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-02-28' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_1_1,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-02-14' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_1_15,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-02-26' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_1_3,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-01-30' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_1_30,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-12-31' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_1_60,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-02-22' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_1_7,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-12-01' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_1_90,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-06-01' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_2_0,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-02-28' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_2_1,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-02-14' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_2_15,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-02-26' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_2_3,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-01-30' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_2_30,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-12-31' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_2_60,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-02-22' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_2_7,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-12-01' AND DATE '2017-03-01' THEN a_num END) AS BIGINT) AS action_2_90
    FROM user_action
    WHERE a_date BETWEEN DATE '2016-06-01' AND DATE '2017-03-01'
    GROUP BY user_id
)
SELECT DATE '2017-03-01' AS cutoff,
       b.user_id,
       b.earliest_date,
       CAST(b.earliest_date IS NOT NULL AS INTEGER) AS bought,
       a.action_1_0,
       a.action_1_1,
       a.action_1_15,
       a.action_1_3,
       a.action_1_30,
       a.action_1_60,
       a.action_1_7,
       a.action_1_90,
       a.action_2_0,
       a.action_2_1,
       a.action_2_15,
       a.action_2_3,
       a.action_2_30,
       a.action_2_60,
       a.action_2_7,
       a.action_2_90,
       t.max_count,
       t.o_area,
       o.o_sku_sum,
       c.score_level_1,
       c.score_level_2,
       c.score_level_3
FROM base b
LEFT JOIN comments c ON c.user_id = b.user_id
LEFT JOIN order_units o ON o.user_id = b.user_id
LEFT JOIN top_area t ON t.user_id = b.user_id
LEFT JOIN actions a ON a.user_id = b.user_id
)
UNION ALL
(
WITH label_orders AS (
    SELECT user_id, min(o_date) AS earliest_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2017-04-01' AND DATE '2017-05-01'
    GROUP BY user_id
),
base AS (
    SELECT u.user_id, l.earliest_date
    FROM user_basic_info u
    LEFT JOIN label_orders l ON l.user_id = u.user_id
),
comments AS (
    SELECT user_id,
        CAST(sum(CASE WHEN score_level = 1 THEN 1 END) AS BIGINT) AS score_level_1,
        CAST(sum(CASE WHEN score_level = 2 THEN 1 END) AS BIGINT) AS score_level_2,
        CAST(sum(CASE WHEN score_level = 3 THEN 1 END) AS BIGINT) AS score_level_3
    FROM user_comment_score
    WHERE CAST(comment_create_tm AS DATE) BETWEEN DATE '2016-07-01' AND DATE '2017-04-01' AND score_level > 0
    GROUP BY user_id
),
order_units AS (
    SELECT user_id, CAST(sum(o_sku_num) AS BIGINT) AS o_sku_sum
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01'
    GROUP BY user_id
),
area_counts AS (
    SELECT user_id, o_area, count(o_area) AS n
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01'
    GROUP BY user_id, o_area
),
top_area AS (
    SELECT user_id, o_area, n AS max_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, o_area ASC NULLS LAST) AS rn
        FROM area_counts
    )
    WHERE rn = 1
),
actions AS (
    SELECT user_id,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_0,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-03-31' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_1,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-03-17' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_15,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-03-29' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_3,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-03-02' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_30,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-01-31' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_60,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-03-25' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_7,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-01-01' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_1_90,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_0,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-03-31' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_1,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-03-17' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_15,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-03-29' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_3,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-03-02' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_30,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-01-31' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_60,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-03-25' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_7,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-01-01' AND DATE '2017-04-01' THEN a_num END) AS BIGINT) AS action_2_90
    FROM user_action
    WHERE a_date BETWEEN DATE '2016-07-01' AND DATE '2017-04-01'
    GROUP BY user_id
)
SELECT DATE '2017-04-01' AS cutoff,
       b.user_id,
       b.earliest_date,
       CAST(b.earliest_date IS NOT NULL AS INTEGER) AS bought,
       a.action_1_0,
       a.action_1_1,
       a.action_1_15,
       a.action_1_3,
       a.action_1_30,
       a.action_1_60,
       a.action_1_7,
       a.action_1_90,
       a.action_2_0,
       a.action_2_1,
       a.action_2_15,
       a.action_2_3,
       a.action_2_30,
       a.action_2_60,
       a.action_2_7,
       a.action_2_90,
       t.max_count,
       t.o_area,
       o.o_sku_sum,
       c.score_level_1,
       c.score_level_2,
       c.score_level_3
FROM base b
LEFT JOIN comments c ON c.user_id = b.user_id
LEFT JOIN order_units o ON o.user_id = b.user_id
LEFT JOIN top_area t ON t.user_id = b.user_id
LEFT JOIN actions a ON a.user_id = b.user_id
)
UNION ALL
(
WITH label_orders AS (
    SELECT user_id, min(o_date) AS earliest_date
    FROM user_order
    WHERE o_date BETWEEN DATE '2017-05-01' AND DATE '2017-06-01'
    GROUP BY user_id
),
base AS (
    SELECT u.user_id, l.earliest_date
    FROM user_basic_info u
    LEFT JOIN label_orders l ON l.user_id = u.user_id
),
comments AS (
    SELECT user_id,
        CAST(sum(CASE WHEN score_level = 1 THEN 1 END) AS BIGINT) AS score_level_1,
        CAST(sum(CASE WHEN score_level = 2 THEN 1 END) AS BIGINT) AS score_level_2,
        CAST(sum(CASE WHEN score_level = 3 THEN 1 END) AS BIGINT) AS score_level_3
    FROM user_comment_score
    WHERE CAST(comment_create_tm AS DATE) BETWEEN DATE '2016-08-01' AND DATE '2017-05-01' AND score_level > 0
    GROUP BY user_id
),
order_units AS (
    SELECT user_id, CAST(sum(o_sku_num) AS BIGINT) AS o_sku_sum
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-08-01' AND DATE '2017-05-01'
    GROUP BY user_id
),
area_counts AS (
    SELECT user_id, o_area, count(o_area) AS n
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-08-01' AND DATE '2017-05-01'
    GROUP BY user_id, o_area
),
top_area AS (
    SELECT user_id, o_area, n AS max_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, o_area ASC NULLS LAST) AS rn
        FROM area_counts
    )
    WHERE rn = 1
),
actions AS (
    SELECT user_id,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2016-08-01' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_1_0,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-04-30' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_1_1,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-04-16' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_1_15,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-04-28' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_1_3,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-04-01' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_1_30,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-03-02' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_1_60,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-04-24' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_1_7,
        CAST(sum(CASE WHEN a_type = 1 AND a_date BETWEEN DATE '2017-01-31' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_1_90,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2016-08-01' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_2_0,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-04-30' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_2_1,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-04-16' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_2_15,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-04-28' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_2_3,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-04-01' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_2_30,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-03-02' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_2_60,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-04-24' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_2_7,
        CAST(sum(CASE WHEN a_type = 2 AND a_date BETWEEN DATE '2017-01-31' AND DATE '2017-05-01' THEN a_num END) AS BIGINT) AS action_2_90
    FROM user_action
    WHERE a_date BETWEEN DATE '2016-08-01' AND DATE '2017-05-01'
    GROUP BY user_id
)
SELECT DATE '2017-05-01' AS cutoff,
       b.user_id,
       b.earliest_date,
       CAST(b.earliest_date IS NOT NULL AS INTEGER) AS bought,
       a.action_1_0,
       a.action_1_1,
       a.action_1_15,
       a.action_1_3,
       a.action_1_30,
       a.action_1_60,
       a.action_1_7,
       a.action_1_90,
       a.action_2_0,
       a.action_2_1,
       a.action_2_15,
       a.action_2_3,
       a.action_2_30,
       a.action_2_60,
       a.action_2_7,
       a.action_2_90,
       t.max_count,
       t.o_area,
       o.o_sku_sum,
       c.score_level_1,
       c.score_level_2,
       c.score_level_3
FROM base b
LEFT JOIN comments c ON c.user_id = b.user_id
LEFT JOIN order_units o ON o.user_id = b.user_id
LEFT JOIN top_area t ON t.user_id = b.user_id
LEFT JOIN actions a ON a.user_id = b.user_id
)
