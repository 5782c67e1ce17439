-- uses: sequenced_purchase
SELECT user_identifier, min(created_date) AS first_at, min(created_date) FILTER (order_seq = 2) AS second_at,
       min(created_date) FILTER (order_seq = 3) AS third_at, max(created_date) AS last_at, count(*) AS order_count,
       coalesce(sum(amount), 0)::BIGINT AS total_amount
FROM sequenced_purchase GROUP BY user_identifier
