-- uses: campaign_spend
SELECT used_day, count(*) AS spend_count, coalesce(sum(used_point), 0)::BIGINT AS used_amount
FROM campaign_spend WHERE used_day - grant_day BETWEEN 0 AND 8 GROUP BY used_day
