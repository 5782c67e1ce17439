-- The issued coupons that were used at a known time.
SELECT *, (used_date + INTERVAL 9 HOUR)::DATE AS used_day
FROM issued_coupon
WHERE status = 'USED' AND used_date IS NOT NULL
