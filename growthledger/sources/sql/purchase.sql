-- The qualifying orders.
SELECT order_id, user_identifier, created_date, amount, (created_date + INTERVAL 9 HOUR)::DATE AS order_day
FROM user_order
WHERE kind = 0 AND status > 1 AND user_identifier IS NOT NULL AND created_date IS NOT NULL
