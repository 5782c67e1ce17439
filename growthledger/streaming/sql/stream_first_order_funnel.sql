-- uses: all_signup_cohorts
SELECT * FROM all_signup_cohorts
