SELECT DISTINCT change_id, (changed_at + INTERVAL 9 HOUR)::DATE AS change_day, * EXCLUDE (change_id)
FROM issued_coupon_change
