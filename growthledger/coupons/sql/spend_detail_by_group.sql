-- uses: labelled_record
SELECT used_day, coupon_group_identifier AS dimension, issue_kind, benefit, coupon_name,
       count(*) AS used_count, sum(benefit)::BIGINT AS used_amount
FROM labelled_record WHERE used_day IS NOT NULL GROUP BY ALL
