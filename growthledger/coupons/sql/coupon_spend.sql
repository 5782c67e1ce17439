-- uses: labelled_record
SELECT used_day,
       coalesce(sum(benefit) FILTER (label = 'manual'), 0)::BIGINT AS manual,
       coalesce(sum(benefit) FILTER (label = 'premium'), 0)::BIGINT AS premium,
       coalesce(sum(benefit) FILTER (label = 'standard'), 0)::BIGINT AS standard
FROM labelled_record
WHERE label <> 'outlier' AND status = 'USED' AND used_date IS NOT NULL
GROUP BY used_day
