-- Every purchase with its number and its neighbours in its buyer's history.
-- uses: purchase
SELECT *, row_number() OVER buyer AS order_seq, lag(order_day) OVER buyer AS prev_order_day,
       lead(created_date) OVER buyer AS next_time, (lead(order_day) OVER buyer - order_day)::INT AS days_to_next
FROM purchase
WINDOW buyer AS (PARTITION BY user_identifier ORDER BY created_date, order_id)
