-- uses: labelled_record
SELECT used_day, coupon_identifier, issue_kind, benefit, coupon_name,
       count(*) AS used_count, sum(benefit)::BIGINT AS used_amount, label
FROM labelled_record WHERE used_day IS NOT NULL GROUP BY ALL
