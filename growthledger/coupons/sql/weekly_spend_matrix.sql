-- uses: spend_by_label
PIVOT (SELECT date_trunc('week', used_day)::DATE AS week_start, label, used_amount FROM spend_by_label)
ON label IN ('manual', 'premium', 'standard') USING sum(used_amount)::BIGINT GROUP BY week_start
