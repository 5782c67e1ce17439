-- uses: issuance
WITH timed AS (
    SELECT *, if(status = 'USED', used_date, least(revoked_at, expires_at)) AS end_time,
           CASE WHEN status = 'USED' THEN 'used' WHEN revoked_at = end_time THEN 'revoked' ELSE 'expired' END AS ending,
           if(end_time IS NULL, DATE '9999-12-31', greatest((end_time + INTERVAL 9 HOUR)::DATE, issued_day)) AS end_day
    FROM issuance LEFT JOIN issued_coupon_validity ON issued_coupon_identifier = identifier
    WHERE end_time IS NOT NULL OR status = 'AVAILABLE'
), days AS (
    SELECT unnest(generate_series(min(issued_day), DATE '2024-07-14', INTERVAL 1 DAY))::DATE AS report_day FROM timed
)
SELECT report_day,
       coalesce(sum(benefit) FILTER (issued_day = report_day), 0)::BIGINT AS issued_amount,
       coalesce(sum(benefit) FILTER (end_day = report_day AND ending = 'used'), 0)::BIGINT AS used_amount,
       coalesce(sum(benefit) FILTER (end_day = report_day AND ending = 'revoked'), 0)::BIGINT AS revoked_amount,
       coalesce(sum(benefit) FILTER (end_day = report_day AND ending = 'expired'), 0)::BIGINT AS expired_amount,
       coalesce(sum(benefit) FILTER (end_day > report_day), 0)::BIGINT AS outstanding_amount,
       count(*) FILTER (end_day > report_day) AS outstanding_count,
       count(DISTINCT user_identifier) FILTER (end_day > report_day) AS holders
FROM days LEFT JOIN timed ON report_day BETWEEN issued_day AND end_day GROUP BY report_day
