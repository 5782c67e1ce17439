WITH running AS (
    SELECT identifier, amount, created_date,
           sum(coalesce(used_point, 0)) OVER (PARTITION BY identifier ORDER BY created_date)::BIGINT AS used,
           row_number() OVER (PARTITION BY identifier, created_date, used_point) AS copy
    FROM point_grant JOIN point_used_history ON identifier = accumulated_point_id
    WHERE created_date IS NOT NULL
)
SELECT identifier, amount, min(created_date) FILTER (used > amount) AS overdrawn_at, max(used) AS peak_used,
       arg_max(used, created_date) AS final_used, count(*) FILTER (copy > 1) AS repeated_rows
FROM running GROUP BY identifier, amount HAVING peak_used > amount
