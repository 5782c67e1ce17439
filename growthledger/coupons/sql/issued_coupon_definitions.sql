-- uses: definition
SELECT identifier, coupon_identifier, coupon_name, coupon_group_identifier
FROM issued_coupon JOIN definition USING (coupon_identifier)
