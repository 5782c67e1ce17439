-- uses: issuance, definition, purchase
SELECT date_trunc('week', issued_day)::DATE AS issue_week, coupon_group_identifier, count(*) AS issued_count,
       count(*) FILTER (order_day - issued_day <= 4) AS within_4d,
       count(*) FILTER (order_day - issued_day <= 7) AS within_7d,
       count(*) FILTER (order_day - issued_day <= 10) AS within_10d
FROM issuance i JOIN definition USING (coupon_identifier)
ASOF LEFT JOIN purchase o ON o.user_identifier = i.user_identifier AND i.got_date <= o.created_date
WHERE i.user_identifier IS NOT NULL AND coupon_group_identifier IS NOT NULL
GROUP BY ALL
