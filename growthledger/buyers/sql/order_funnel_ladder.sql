-- uses: sequenced_purchase
SELECT least(order_seq, 10)::INT AS step, order_day AS cohort_day, count(*) AS cohort_size,
       count(*) FILTER (days_to_next <= 4) AS within_4d, count(*) FILTER (days_to_next <= 7) AS within_7d,
       count(*) FILTER (days_to_next <= 10) AS within_10d, count(*) FILTER (days_to_next <= 14) AS within_14d
FROM sequenced_purchase GROUP BY ALL
