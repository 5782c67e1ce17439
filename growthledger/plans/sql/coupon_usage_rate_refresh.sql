-- uses: coupon_issuance_detail
WITH sums AS (
    SELECT issued_day AS report_day,
           CASE WHEN issue_kind = 'MANUAL' THEN 'manual'
                WHEN benefit >= 3000 THEN 'premium' ELSE 'standard' END AS label,
           [sum(issued_count), sum(available_count), sum(used_count),
            round_even(sum(used_users) / greatest(sum(issued_users), 1) * 1000, 0) / 1000,
            round_even(sum(used_count) / sum(issued_count) * 1000, 0) / 1000] AS block
    FROM coupon_issuance_detail WHERE benefit IS NULL OR benefit <= 20000 GROUP BY ALL
), written AS (
    SELECT report_day,
           label || '_' || unnest(['issued_count', 'available_count', 'used_count', 'user_rate', 'use_rate']) AS header,
           unnest(coalesce(block, [0, 0, 0, 0, 0])) AS fresh
    FROM (SELECT DISTINCT report_day FROM sums) CROSS JOIN (SELECT DISTINCT label FROM sums)
    LEFT JOIN sums USING (report_day, label)
)
PIVOT (FROM written FULL JOIN (FROM report_cell WHERE sheet_name = 'coupon_usage') USING (report_day, header))
ON header IN (
    'manual_issued_count', 'manual_available_count', 'manual_used_count', 'manual_user_rate', 'manual_use_rate',
    'premium_issued_count', 'premium_available_count', 'premium_used_count', 'premium_user_rate', 'premium_use_rate',
    'standard_issued_count', 'standard_available_count', 'standard_used_count', 'standard_user_rate',
    'standard_use_rate', 'goal')
USING max(coalesce(fresh, cell_value)) GROUP BY report_day
