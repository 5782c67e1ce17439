-- uses: purchase, third_order_cohort
SELECT order_id, user_identifier, order_day, amount FROM purchase SEMI JOIN third_order_cohort USING (user_identifier)
