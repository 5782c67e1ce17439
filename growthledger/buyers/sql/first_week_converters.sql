-- uses: signup_lag
SELECT * EXCLUDE (signup_at) FROM signup_lag WHERE lag_days <= 7
