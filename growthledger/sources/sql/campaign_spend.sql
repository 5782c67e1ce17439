-- The dated spends of campaign points, with their grant's user and time.
SELECT s.*, g.user_identifier, g.date AS granted_at,
       (s.created_date + INTERVAL 9 HOUR)::DATE AS used_day, (g.date + INTERVAL 9 HOUR)::DATE AS grant_day
FROM point_used_history s
JOIN point_grant g ON g.identifier = s.accumulated_point_id
WHERE g.status = 11 AND s.created_date IS NOT NULL
