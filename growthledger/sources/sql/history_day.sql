-- Every business day of the service's history.
SELECT day::DATE AS report_day FROM generate_series(DATE '2023-12-01', DATE '2024-07-14', INTERVAL 1 DAY) days(day)
