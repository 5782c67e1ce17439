-- The dated campaign grants with their net spend.
SELECT *, (date + INTERVAL 9 HOUR)::DATE AS grant_day,
       (SELECT coalesce(sum(used_point), 0) FROM point_used_history
        WHERE accumulated_point_id = identifier) AS net_spend
FROM point_grant WHERE status = 11 AND date IS NOT NULL
