-- uses: all_signup_cohorts
SELECT cohort_day, cohort_size,
       if(cohort_day + 4 <= '2024-07-14', within_4d / cohort_size, NULL) AS rate_4d,
       if(cohort_day + 7 <= '2024-07-14', within_7d / cohort_size, NULL) AS rate_7d,
       if(cohort_day + 10 <= '2024-07-14', within_10d / cohort_size, NULL) AS rate_10d,
       if(rate_7d IS NULL, NULL, sum(within_7d) OVER week / sum(cohort_size) OVER week) AS pooled_rate_7d
FROM all_signup_cohorts WHERE cohort_day <= '2024-07-14'
WINDOW week AS (ORDER BY cohort_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
