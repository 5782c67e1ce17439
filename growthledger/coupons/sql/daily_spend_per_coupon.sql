-- uses: redemption
SELECT used_day, coupon_identifier, count(*) AS used_count, coalesce(sum(benefit), 0)::BIGINT AS used_amount,
       count(benefit) AS valued_count
FROM redemption GROUP BY ALL
