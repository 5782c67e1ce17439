-- uses: sequenced_purchase
SELECT order_id, user_identifier, order_day,
       max(order_day) FILTER (order_seq = 2) OVER (PARTITION BY user_identifier) AS cohort_day
FROM sequenced_purchase QUALIFY cohort_day IS NOT NULL
