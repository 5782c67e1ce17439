-- uses: checked_job
SELECT job_name, strftime(first_day - 8, '%Y-%m-%d') AS grants_from, last_day,
       (SELECT count(*) FROM point_grant
        WHERE status = 11 AND (date + INTERVAL 9 HOUR)::DATE BETWEEN first_day - 8 AND last_day) AS grant_count
FROM checked_job WHERE job_type = 'point_spend' AND first_day - 8 <= last_day
