-- The issued coupons whose issue time is known.
SELECT *, (got_date + INTERVAL 9 HOUR)::DATE AS issued_day
FROM issued_coupon
WHERE got_date IS NOT NULL
