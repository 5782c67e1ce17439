-- uses: buyer_profile
SELECT user_identifier, frequency AS order_count, DATE '2024-07-14' - recency_days AS last_order_day,
       recency_days AS idle_days,
       (SELECT count(*) FROM issued_coupon
        WHERE user_identifier = b.user_identifier AND status = 'USED') AS coupons_used
FROM buyer_profile b
WHERE recency_days > 14 AND user_identifier IN (SELECT identifier FROM app_user WHERE level = 1)
  AND NOT EXISTS (FROM issued_coupon WHERE user_identifier = b.user_identifier AND status = 'AVAILABLE')
