-- uses: labelled_record
SELECT used_day, coupon_identifier, issue_kind, benefit, coupon_name,
       count(*) AS used_count, sum(benefit)::BIGINT AS used_amount
FROM labelled_record
SEMI JOIN (FROM tracked_coupon WHERE job_name = 'brand_spend') USING (coupon_identifier)
WHERE status = 'USED' AND used_date BETWEEN '2023-12-31 15:00:00' AND '2024-06-30 14:59:59'
GROUP BY ALL
