-- uses: signup_lag
WITH members AS (
    SELECT date_trunc('month', cohort_day)::DATE AS cohort_month,
           coalesce(first_order_day <= '2024-07-14', false) AS ordered,
           if(ordered, greatest(lag_days, 0), DATE '2024-07-14' - cohort_day)::INT AS duration
    FROM signup_lag WHERE cohort_day <= '2024-07-14'
), steps AS (
    SELECT cohort_month, lag_days, count(*) AS at_risk, count(*) FILTER (duration = lag_days AND ordered) AS converted,
           count(*) FILTER (duration = lag_days AND NOT ordered) AS censored
    FROM (SELECT DISTINCT cohort_month, duration AS lag_days FROM members) JOIN members USING (cohort_month)
    WHERE duration >= lag_days GROUP BY ALL
)
SELECT *, product(1 - converted / at_risk) OVER (PARTITION BY cohort_month ORDER BY lag_days) AS survival FROM steps
