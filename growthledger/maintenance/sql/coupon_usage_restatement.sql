-- uses: issued_coupon_merge
SELECT (got_date + INTERVAL 9 HOUR)::DATE AS issued_day, coupon_identifier,
       count(*) FILTER (is_old) AS old_issued, count(*) FILTER (NOT is_old) AS new_issued,
       count(*) FILTER (is_old AND status = 'USED') AS old_used,
       count(*) FILTER (NOT is_old AND status = 'USED') AS new_used,
       coalesce(sum(benefit) FILTER (is_old AND status = 'USED'), 0)::BIGINT AS old_amount,
       coalesce(sum(benefit) FILTER (NOT is_old AND status = 'USED'), 0)::BIGINT AS new_amount
FROM (SELECT *, true AS is_old FROM issued_coupon UNION ALL SELECT *, false FROM issued_coupon_merge)
WHERE got_date IS NOT NULL
GROUP BY issued_day, coupon_identifier
HAVING (old_issued, old_used, old_amount) <> (new_issued, new_used, new_amount)
