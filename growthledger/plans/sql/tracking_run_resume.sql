-- uses: job_write
SELECT DISTINCT ON (sheet_name, report_day, header) sheet_name, report_day, header, cell_value
FROM (FROM job_write UNION ALL BY NAME FROM report_cell)
WHERE cell_value IS NOT NULL
ORDER BY sheet_name, report_day, header, run_order DESC NULLS LAST, job_name DESC
