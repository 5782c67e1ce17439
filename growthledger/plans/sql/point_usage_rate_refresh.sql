-- uses: point_spend_refresh, spent_grant
WITH rates AS (
    SELECT grant_day AS report_day,
           coalesce(round_even(sum(net_spend) / nullif(sum(amount), 0) * 1000, 0) / 1000, 0) AS use_rate
    FROM spent_grant WHERE date BETWEEN '2023-12-31 15:00:00' AND '2024-06-30 14:59:59' GROUP BY grant_day
)
SELECT report_day, used_amount, use_rate, goal FROM point_spend_refresh FULL JOIN rates USING (report_day)
