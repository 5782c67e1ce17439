-- uses: sequenced_purchase
WITH written AS (
    SELECT order_day AS report_day,
           unnest(['cohort_size', 'within_4d', 'within_7d', 'within_10d', 'within_14d']) AS header,
           unnest([count(*), count(*) FILTER (days_to_next <= 4), count(*) FILTER (days_to_next <= 7),
                   count(*) FILTER (days_to_next <= 10), count(*) FILTER (days_to_next <= 14)]) AS fresh
    FROM sequenced_purchase
    WHERE order_seq = 1 AND created_date BETWEEN '2023-12-31 15:00:00' AND '2024-06-30 14:59:59'
    GROUP BY order_day HAVING min(days_to_next) <= 4
)
PIVOT (FROM written FULL JOIN (FROM report_cell WHERE sheet_name = 'second_order') USING (report_day, header))
ON header IN ('cohort_size', 'within_4d', 'within_7d', 'within_10d', 'within_14d', 'goal')
USING max(coalesce(fresh, cell_value)) GROUP BY report_day
