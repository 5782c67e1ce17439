-- uses: signup, purchase
WITH member_weeks AS (
    SELECT user_identifier, date_trunc('week', signup_day)::DATE AS cohort_week,
           unnest(generate_series(0, (DATE '2024-07-08' - cohort_week) // 7))::INT AS week_offset
    FROM signup
)
SELECT cohort_week, week_offset, count(*) AS cohort_size, count(week) AS active_users,
       count(week) / count(*) AS retention
FROM member_weeks m
LEFT JOIN (SELECT DISTINCT user_identifier, date_trunc('week', order_day)::DATE AS week FROM purchase) o
    ON o.user_identifier = m.user_identifier AND week = cohort_week + 7 * week_offset
GROUP BY ALL
