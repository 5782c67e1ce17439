-- uses: redemption, record
WITH sums AS (
    SELECT used_day AS report_day, issue_kind AS header, sum(benefit) AS amount
    FROM redemption JOIN record USING (identifier) WHERE issue_kind IS NOT NULL GROUP BY ALL
), sheet AS (
    FROM report_cell WHERE sheet_name = 'spend_by_kind'
)
SELECT report_day, header,
       if(report_day IN (SELECT report_day FROM sums) AND header IN (SELECT header FROM sums),
          coalesce(amount, 0), cell_value) AS cell_value
FROM (SELECT report_day FROM sums UNION SELECT report_day FROM sheet) CROSS JOIN (SELECT DISTINCT header FROM sheet)
LEFT JOIN sums USING (report_day, header) LEFT JOIN sheet USING (report_day, header)
