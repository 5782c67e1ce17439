-- uses: purchase, history_day
WITH active AS (
    SELECT *, min(week_start) OVER (PARTITION BY user_identifier) AS first_week
    FROM (SELECT DISTINCT user_identifier, date_trunc('week', order_day)::DATE AS week_start FROM purchase)
), moves AS (
    FROM active
    FULL JOIN (SELECT user_identifier, week_start + 7 AS week_start, true AS was_active FROM active)
        USING (user_identifier, week_start)
)
SELECT week_start, count(first_week) AS active_users, count(*) FILTER (first_week = week_start) AS new_users,
       count(first_week) FILTER (was_active) AS retained_users,
       active_users - new_users - retained_users AS returning_users,
       count(was_active) - retained_users AS churned_users,
       (active_users - retained_users) / nullif(churned_users, 0) AS quick_ratio
FROM (SELECT DISTINCT date_trunc('week', report_day)::DATE AS week_start FROM history_day)
LEFT JOIN moves USING (week_start)
GROUP BY week_start
