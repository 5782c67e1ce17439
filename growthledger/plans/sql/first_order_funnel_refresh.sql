-- uses: signup_first_order_lag
WITH written AS (
    SELECT cohort_day AS report_day, unnest(['cohort_size', 'within_4d', 'within_7d', 'within_10d']) AS header,
           unnest([count(*), count(*) FILTER (lag_days <= 4), count(*) FILTER (lag_days <= 7),
                   count(*) FILTER (lag_days <= 10)]) AS fresh
    FROM signup_first_order_lag GROUP BY cohort_day HAVING min(lag_days) <= 4
)
PIVOT (FROM written FULL JOIN (FROM report_cell WHERE sheet_name = 'first_order') USING (report_day, header))
ON header IN ('cohort_size', 'within_4d', 'within_7d', 'within_10d', 'goal')
USING max(coalesce(fresh, cell_value)) GROUP BY report_day
