-- uses: signup_lag
SELECT cohort_day, count(*) AS cohort_size, count(*) FILTER (lag_days <= 4) AS within_4d,
       count(*) FILTER (lag_days <= 7) AS within_7d, count(*) FILTER (lag_days <= 10) AS within_10d
FROM signup_lag GROUP BY cohort_day
