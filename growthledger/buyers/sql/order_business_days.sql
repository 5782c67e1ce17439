SELECT order_id, created_date, (created_date + INTERVAL 9 HOUR)::DATE AS order_day,
       date_trunc('week', order_day)::DATE AS order_week, date_trunc('month', order_day)::DATE AS order_month
FROM user_order
