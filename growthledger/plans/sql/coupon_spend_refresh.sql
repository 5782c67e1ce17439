-- uses: labelled_record
WITH sums AS (
    SELECT used_day AS report_day, label AS header, sum(benefit) AS amount
    FROM labelled_record
    WHERE label <> 'outlier' AND status = 'USED' AND used_date BETWEEN '2023-12-31 15:00:00' AND '2024-06-30 14:59:59'
      AND coupon_group_identifier IN (SELECT coupon_group_identifier FROM tracked_coupon
                                      WHERE job_name = 'coupon_spend')
    GROUP BY ALL
), written AS (
    SELECT report_day, header, coalesce(amount, 0)::DOUBLE AS fresh
    FROM (SELECT DISTINCT report_day FROM sums) CROSS JOIN (SELECT DISTINCT header FROM sums)
    LEFT JOIN sums USING (report_day, header)
)
PIVOT (FROM written FULL JOIN (FROM report_cell WHERE sheet_name = 'coupon_spend') USING (report_day, header))
ON header IN ('manual', 'premium', 'standard', 'goal') USING max(coalesce(fresh, cell_value)) GROUP BY report_day
