-- uses: labelled_record
WITH written AS (
    SELECT used_day AS report_day, 'premium' AS header, coalesce(sum(benefit) FILTER (label = 'premium'), 0) AS fresh
    FROM labelled_record SEMI JOIN (FROM tracked_coupon WHERE job_name = 'brand_spend') USING (coupon_identifier)
    WHERE label <> 'outlier' AND status = 'USED' AND used_date IS NOT NULL
    GROUP BY ALL
)
PIVOT (FROM written FULL JOIN (FROM report_cell WHERE sheet_name = 'brand_spend') USING (report_day, header))
ON header IN ('premium', 'goal') USING max(coalesce(fresh, cell_value)) GROUP BY report_day
