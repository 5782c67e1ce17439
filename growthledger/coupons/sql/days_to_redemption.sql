-- uses: redemption
SELECT identifier, (got_date + INTERVAL 9 HOUR)::DATE AS issued_day, used_day,
       (used_day - issued_day)::INT AS delay_days
FROM redemption
