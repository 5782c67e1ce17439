-- Every sign-up with the days to their first purchase.
-- uses: signup, first_order_days
SELECT user_identifier, signup_at, signup_day AS cohort_day, first_order_day,
       (first_order_day - signup_day)::INT AS lag_days
FROM signup LEFT JOIN first_order_days USING (user_identifier)
