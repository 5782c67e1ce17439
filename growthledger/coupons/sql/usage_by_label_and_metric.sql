-- uses: usage_by_label
SELECT issued_day, label, unnest(['issued_count', 'available_count', 'used_count', 'user_rate', 'use_rate']) AS metric,
       unnest([issued_count, available_count, used_count, user_rate, use_rate]) AS value
FROM usage_by_label
