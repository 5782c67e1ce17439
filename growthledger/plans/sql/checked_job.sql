-- Every configured job with its UTC bounds and the first error that applies to it, if any.
-- uses: job_selector
SELECT *, if(start_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(start_date AS DATE), NULL) AS first_day,
       if(end_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(end_date AS DATE), NULL) AS last_day,
       first_day - INTERVAL 9 HOUR AS opens, last_day + INTERVAL '14:59:59' AS closes,
       CASE WHEN NOT coalesce(job_type IN ('used_amount', 'using_rate', 'first_funnel', 'order_funnel', 'point_spend'),
                              false) THEN 'unknown_type'
            WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
            WHEN job_type IN ('used_amount', 'using_rate') AND selector = 'none' THEN 'no_selector'
            WHEN job_type = 'order_funnel' AND n_funnel IS NULL THEN 'bad_n'
            WHEN NOT EXISTS (FROM report_cell WHERE sheet_name = j.sheet_name) THEN 'no_sheet' END AS error
FROM job_selector j
