-- uses: signup_lag
SELECT * EXCLUDE (signup_at) FROM signup_lag WHERE signup_at BETWEEN '2023-12-31 15:00:00' AND '2024-06-30 14:59:59'
