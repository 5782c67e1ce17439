-- uses: labelled_record
SELECT used_day, coupon_group_identifier, count(*) AS used_count, coalesce(sum(benefit), 0)::BIGINT AS used_amount
FROM labelled_record WHERE used_day IS NOT NULL GROUP BY ALL
