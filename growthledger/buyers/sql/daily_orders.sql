-- uses: purchase
SELECT report_day, count(order_id) AS order_count, coalesce(sum(amount), 0)::BIGINT AS revenue
FROM (SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS report_day FROM purchase)
LEFT JOIN purchase ON order_day = report_day GROUP BY report_day
