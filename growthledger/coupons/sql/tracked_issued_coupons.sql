-- uses: definition
SELECT identifier, coupon_identifier, coupon_group_identifier
FROM issued_coupon JOIN definition USING (coupon_identifier)
WHERE coupon_group_identifier IN (SELECT coupon_group_identifier FROM tracked_coupon WHERE job_name = 'coupon_spend')
