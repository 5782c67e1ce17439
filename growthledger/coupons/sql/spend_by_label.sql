-- uses: labelled_record
SELECT used_day, label, count(*) AS used_count, coalesce(sum(benefit), 0)::BIGINT AS used_amount
FROM labelled_record WHERE used_day IS NOT NULL AND label <> 'outlier' GROUP BY ALL ORDER BY used_day, label
