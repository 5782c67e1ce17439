-- uses: issuance, definition
SELECT coupon_group_identifier, age_days,
       count(*) FILTER (issued_day + age_days <= '2024-07-14') AS observed_count,
       count(*) FILTER (issued_day + age_days <= '2024-07-14' AND status = 'USED'
                        AND (used_date + INTERVAL 9 HOUR)::DATE - issued_day <= age_days) AS used_count,
       used_count / nullif(observed_count, 0) AS use_rate
FROM issuance JOIN definition USING (coupon_identifier)
CROSS JOIN (SELECT range::INT AS age_days FROM range(31))
WHERE issued_day <= '2024-07-14' AND coupon_group_identifier IS NOT NULL
GROUP BY coupon_group_identifier, age_days
