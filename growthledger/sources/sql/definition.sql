-- The coupon definitions, keyed as issued coupons refer to them.
SELECT identifier AS coupon_identifier, name AS coupon_name, coupon_group_identifier FROM coupon
