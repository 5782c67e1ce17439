WITH numbered AS (
    SELECT order_id, user_identifier, created_date, row_number() OVER buyer AS order_seq,
           (created_date + INTERVAL 9 HOUR)::DATE AS order_day, lag(order_day) OVER buyer AS prev_order_day
    FROM user_order WHERE kind = 0 AND status > 1 AND user_identifier IS NOT NULL
    WINDOW buyer AS (PARTITION BY user_identifier ORDER BY created_date NULLS LAST, order_id)
), cohort AS (
    SELECT user_identifier, order_day AS cohort_day
    FROM numbered WHERE order_seq = 2 AND created_date BETWEEN '2023-12-31 15:00:00' AND '2024-06-30 14:59:59'
)
SELECT order_id, user_identifier, order_seq, order_day, prev_order_day,
       (order_day - prev_order_day)::INT AS gap_days, cohort_day
FROM numbered JOIN cohort USING (user_identifier)
