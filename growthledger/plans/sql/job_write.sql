-- What each valid job writes: its days under those of its headers that its sheet has.
-- uses: job_cell
SELECT job_name, run_order, sheet_name, report_day, header, coalesce(cell_value, 0) AS cell_value
FROM (SELECT DISTINCT job_name, report_day FROM job_cell)
JOIN (SELECT DISTINCT job_name, header FROM job_cell) USING (job_name)
LEFT JOIN job_cell USING (job_name, report_day, header)
JOIN tracking_job USING (job_name)
SEMI JOIN report_cell USING (sheet_name, header)
