-- uses: issuance, definition
SELECT CASE grouping(issue_month, coupon_group_identifier, coupon_identifier)
           WHEN 0 THEN 'coupon' WHEN 1 THEN 'group' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       issue_month, coupon_group_identifier, coupon_identifier,
       count(*) AS issued_count, count(*) FILTER (status = 'USED') AS used_count,
       coalesce(sum(benefit) FILTER (status = 'USED'), 0)::BIGINT AS used_amount,
       count(DISTINCT user_identifier) AS issued_users,
       count(DISTINCT user_identifier) FILTER (status = 'USED') AS used_users
FROM (SELECT *, date_trunc('month', issued_day)::DATE AS issue_month FROM issuance)
JOIN definition USING (coupon_identifier)
GROUP BY ROLLUP (issue_month, coupon_group_identifier, coupon_identifier)
HAVING count(*) > 0
