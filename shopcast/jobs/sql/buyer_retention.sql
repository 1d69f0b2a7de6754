WITH months AS (
    SELECT DISTINCT user_id, date_trunc('month', o_date)::DATE AS month
    FROM user_order
    WHERE o_date BETWEEN DATE '2016-05-01' AND DATE '2017-05-31'
),
cohorts AS (
    SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id
),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY cohort_month
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INT AS month_no,
    cohort_users,
    count(*) AS buyers,
    count(*) / cohort_users AS retention
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_users
