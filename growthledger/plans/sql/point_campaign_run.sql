-- uses: point_spend_refresh, spent_grant
WITH rates AS (
    SELECT grant_day AS report_day, coalesce(sum(net_spend) / nullif(sum(amount), 0), 0) AS use_rate
    FROM spent_grant WHERE grant_day BETWEEN '2023-12-15' AND '2024-07-07' GROUP BY grant_day
)
SELECT report_day, used_amount, use_rate, goal FROM point_spend_refresh FULL JOIN rates USING (report_day)
