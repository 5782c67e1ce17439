-- uses: labelled_record
WITH holdings AS (
    SELECT *, if(user_identifier IS NULL, NULL,
                 (user_identifier, coupon_identifier, min_order_amount, benefit, issue_kind)) AS holding
    FROM labelled_record SEMI JOIN (FROM tracked_coupon WHERE job_name = 'brand_usage') USING (coupon_identifier)
    WHERE label <> 'outlier' AND got_date IS NOT NULL
), sums AS (
    SELECT issued_day AS report_day, label, count(*) AS issued, count(*) FILTER (status = 'AVAILABLE') AS available,
           count(*) FILTER (status = 'USED') AS used,
           count(DISTINCT holding) FILTER (status = 'USED') / greatest(count(DISTINCT holding), 1) AS user_share
    FROM holdings GROUP BY ALL
), written AS (
    SELECT report_day,
           label || '_' || unnest(['issued_count', 'available_count', 'used_count', 'user_rate', 'use_rate']) AS header,
           unnest(if(issued IS NULL, [0, 0, 0, 0, 0], [issued, available, used,
                  round_even(user_share * 1000, 0) / 1000, round_even(used / issued * 1000, 0) / 1000])) AS fresh
    FROM (SELECT DISTINCT report_day, unnest(['premium', 'standard']) AS label FROM sums)
    LEFT JOIN sums USING (report_day, label)
)
PIVOT (FROM written FULL JOIN (FROM report_cell WHERE sheet_name = 'brand_usage') USING (report_day, header))
ON header IN (
    'premium_issued_count', 'premium_available_count', 'premium_used_count', 'premium_user_rate', 'premium_use_rate',
    'standard_issued_count', 'standard_available_count', 'standard_used_count', 'standard_user_rate',
    'standard_use_rate', 'goal')
USING max(coalesce(fresh, cell_value)) GROUP BY report_day
