-- Each buyer's recency, frequency and money spent as of the last complete day.
-- uses: purchase
SELECT user_identifier, (DATE '2024-07-14' - max(order_day))::INT AS recency_days, count(*) AS frequency,
       coalesce(sum(amount), 0)::BIGINT AS monetary
FROM purchase WHERE order_day <= '2024-07-14' GROUP BY user_identifier
