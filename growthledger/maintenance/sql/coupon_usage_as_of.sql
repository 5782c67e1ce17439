WITH versions AS (
    FROM issued_coupon UNION ALL BY NAME FROM issued_coupon_change WHERE changed_at < '2024-07-17 15:00:00'
), back_then AS (
    SELECT DISTINCT ON (identifier) * FROM versions ORDER BY identifier, change_id DESC NULLS LAST
)
SELECT (got_date + INTERVAL 9 HOUR)::DATE AS issued_day, count(*) AS issued_count,
       count(*) FILTER (status = 'AVAILABLE') AS available_count, count(*) FILTER (status = 'USED') AS used_count,
       count(*) FILTER (status = 'EXPIRED') AS expired_count,
       count(status) - available_count - used_count - expired_count AS other_count
FROM back_then WHERE change_kind IS DISTINCT FROM 'DELETE' AND got_date IS NOT NULL GROUP BY issued_day
