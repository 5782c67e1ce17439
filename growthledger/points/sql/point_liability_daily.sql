-- uses: history_day
WITH held AS (
    FROM point_grant WHERE date IS NOT NULL AND user_identifier IS NOT NULL
), movements AS (
    SELECT user_identifier, (date + INTERVAL 9 HOUR)::DATE AS day, coalesce(amount, 0) AS granted, 0 AS used FROM held
    UNION ALL
    SELECT user_identifier, (created_date + INTERVAL 9 HOUR)::DATE, 0, coalesce(used_point, 0)
    FROM point_used_history JOIN held ON identifier = accumulated_point_id
), balances AS (
    SELECT report_day, user_identifier, sum(granted - used) AS balance,
           sum(granted) FILTER (day = report_day) AS granted_today, sum(used) FILTER (day = report_day) AS used_today
    FROM history_day LEFT JOIN movements ON day <= report_day GROUP BY ALL
)
SELECT report_day, coalesce(sum(granted_today), 0)::BIGINT AS granted_points,
       coalesce(sum(used_today), 0)::BIGINT AS used_points, coalesce(sum(balance), 0)::BIGINT AS outstanding_points,
       count(*) FILTER (balance > 0) AS holders
FROM balances GROUP BY report_day
