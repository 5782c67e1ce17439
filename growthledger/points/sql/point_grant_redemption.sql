-- uses: spent_grant
SELECT grant_day, count(*) AS grant_count, count(*) FILTER (net_spend > 0) AS used_grants,
       coalesce(sum(amount), 0)::BIGINT AS granted_points, sum(net_spend)::BIGINT AS used_points,
       count(DISTINCT user_identifier) AS granted_users,
       count(DISTINCT user_identifier) FILTER (net_spend > 0) AS used_users,
       used_points / nullif(granted_points, 0) AS use_rate
FROM spent_grant GROUP BY grant_day
