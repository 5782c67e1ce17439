-- uses: campaign_spend
SELECT used_day, coalesce(sum(used_point), 0)::BIGINT AS used_amount
FROM campaign_spend
WHERE granted_at IS NOT NULL
GROUP BY used_day
