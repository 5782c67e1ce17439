-- Every defined coupon once per issuance record, with its business days and its category.
-- uses: definition, record
SELECT *, (got_date + INTERVAL 9 HOUR)::DATE AS issued_day,
       if(status = 'USED', (used_date + INTERVAL 9 HOUR)::DATE, NULL) AS used_day,
       CASE WHEN benefit > 20000 THEN 'outlier' WHEN issue_kind = 'MANUAL' THEN 'manual'
            WHEN benefit >= 3000 THEN 'premium' ELSE 'standard' END AS label
FROM issued_coupon JOIN definition USING (coupon_identifier) JOIN record USING (identifier)
