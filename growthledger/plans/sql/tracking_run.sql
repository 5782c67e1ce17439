-- uses: checked_job, job_cell
SELECT job_name, if(error IS NULL, 'done', 'failed') AS outcome, error,
       count(DISTINCT report_day) AS result_days, min(report_day) AS first_day
FROM checked_job LEFT JOIN job_cell USING (job_name) GROUP BY ALL
