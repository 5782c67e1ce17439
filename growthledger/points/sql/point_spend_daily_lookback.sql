-- uses: campaign_spend
SELECT used_day, coalesce(sum(used_point) FILTER (used_day - grant_day BETWEEN 0 AND 8), 0)::BIGINT AS fresh_amount,
       coalesce(sum(used_point) FILTER (used_day - grant_day > 8), 0)::BIGINT AS older_amount,
       coalesce(sum(used_point) FILTER (used_day < grant_day OR grant_day IS NULL), 0)::BIGINT AS irregular_amount,
       fresh_amount + older_amount + irregular_amount AS total_amount
FROM campaign_spend GROUP BY used_day
