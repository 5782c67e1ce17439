-- uses: sequenced_purchase
SELECT user_identifier, order_day AS cohort_day, days_to_next AS gap_days
FROM sequenced_purchase
WHERE order_seq = 3 AND created_date BETWEEN '2023-12-31 15:00:00' AND '2024-06-30 14:59:59'
