-- uses: purchase
SELECT user_identifier, min(order_day) AS first_order_day FROM purchase GROUP BY user_identifier
