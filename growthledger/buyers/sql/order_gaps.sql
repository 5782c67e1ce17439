-- uses: sequenced_purchase
SELECT order_id, order_day, prev_order_day, (order_day - prev_order_day)::INT AS gap_days FROM sequenced_purchase
