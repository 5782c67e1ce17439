-- uses: sequenced_purchase
SELECT order_id, user_identifier, order_seq FROM sequenced_purchase
