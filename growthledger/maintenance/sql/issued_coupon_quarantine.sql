-- uses: record
WITH checked AS (
    SELECT i.identifier,
           [if(c.identifier IS NULL, 'unknown_coupon', NULL),
            if(u.identifier IS NULL, 'unknown_user', NULL),
            if(got_date IS NULL, 'no_issue_date', NULL),
            if(status IN ('AVAILABLE', 'USED', 'EXPIRED', 'REVOKED', 'PENDING'), NULL, 'bad_status'),
            if(benefit > 0, NULL, 'bad_benefit'),
            if(status = 'USED' AND (used_date IS NULL OR used_date < got_date), 'bad_use_date', NULL),
            if(records IS NULL, 'no_history', NULL),
            if(records > 1, 'many_histories', NULL)] AS faults
    FROM issued_coupon i
    LEFT JOIN coupon c ON c.identifier = i.coupon_identifier
    LEFT JOIN app_user u ON u.identifier = i.user_identifier
    LEFT JOIN (SELECT identifier, count(*) AS records FROM record GROUP BY ALL) r ON r.identifier = i.identifier
)
SELECT identifier, list_any_value(faults) AS reason, list_count(faults)::INT AS failed_checks
FROM checked WHERE failed_checks > 0
