-- uses: issued_coupon_merge
SELECT (got_date + INTERVAL 9 HOUR)::DATE AS issued_day, count(*) AS issued_count,
       count(*) FILTER (status = 'AVAILABLE') AS available_count, count(*) FILTER (status = 'USED') AS used_count,
       count(*) FILTER (status = 'EXPIRED') AS expired_count,
       count(status) - available_count - used_count - expired_count AS other_count,
       used_count / issued_count AS use_rate
FROM issued_coupon_merge WHERE got_date IS NOT NULL GROUP BY issued_day
