-- uses: campaign_spend
SELECT date_trunc('month', used_day)::DATE AS used_month, range::INT AS lookback_days,
       coalesce(sum(used_point) FILTER (used_day - grant_day BETWEEN 0 AND range), 0)::BIGINT AS covered_amount,
       coalesce(sum(used_point), 0)::BIGINT AS total_amount, covered_amount / nullif(total_amount, 0) AS coverage
FROM campaign_spend CROSS JOIN range(61) GROUP BY used_month, range
