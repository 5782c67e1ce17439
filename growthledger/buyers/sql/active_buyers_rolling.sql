-- uses: purchase, history_day
SELECT report_day, count(DISTINCT user_identifier) FILTER (order_day = report_day) AS buyers_1d,
       count(DISTINCT user_identifier) FILTER (order_day > report_day - 7) AS buyers_7d,
       count(DISTINCT user_identifier) AS buyers_28d, buyers_1d / nullif(buyers_28d, 0) AS stickiness
FROM history_day LEFT JOIN purchase ON order_day BETWEEN report_day - 27 AND report_day
GROUP BY report_day
