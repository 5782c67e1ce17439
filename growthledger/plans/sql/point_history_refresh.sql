-- uses: point_spend
WITH written AS (
    SELECT used_day AS report_day, 'used_amount' AS header, used_amount AS fresh FROM point_spend
)
PIVOT (FROM written FULL JOIN (FROM report_cell WHERE sheet_name = 'point_spend') USING (report_day, header))
ON header IN ('used_amount', 'goal') USING max(coalesce(fresh, cell_value)) GROUP BY report_day
