WITH days AS (
    SELECT sheet_name, min(report_day) AS first_day,
           unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE AS report_day
    FROM report_cell GROUP BY sheet_name
), headers AS (
    SELECT DISTINCT sheet_name, header, dense_rank() OVER (PARTITION BY sheet_name ORDER BY header) AS place
    FROM report_cell
)
SELECT sheet_name, report_day, header, (report_day - first_day + 2)::INT AS row_no, (place + 1)::INT AS column_no,
       cell_value
FROM days JOIN headers USING (sheet_name) LEFT JOIN report_cell USING (sheet_name, report_day, header)
