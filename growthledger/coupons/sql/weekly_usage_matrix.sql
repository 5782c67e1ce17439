-- uses: usage_by_label
PIVOT (SELECT date_trunc('week', issued_day)::DATE AS week_start, * FROM usage_by_label)
ON label IN ('manual', 'premium', 'standard')
USING sum(issued_count)::BIGINT AS issued_count, sum(used_count)::BIGINT AS used_count
GROUP BY week_start
