-- uses: sequenced_purchase, purchase
SELECT date_trunc('month', f.order_day)::DATE AS cohort_month, count(*) AS cohort_size,
       count(*) FILTER (days_to_next <= 4) AS reported_returns,
       count(*) FILTER (later.order_day - f.order_day <= 4) AS true_returns,
       (reported_returns - true_returns) / nullif(true_returns, 0) AS overstatement
FROM (FROM sequenced_purchase WHERE order_seq = 1) f
ASOF LEFT JOIN purchase later ON later.user_identifier = f.user_identifier AND f.created_date < later.created_date
GROUP BY cohort_month
