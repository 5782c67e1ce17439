-- uses: redemption, definition
SELECT time_bucket(INTERVAL 15 MINUTE, used_date) - to_minutes(minutes_back) AS window_start, coupon_group_identifier,
       count(*) AS used_count, coalesce(sum(benefit), 0)::BIGINT AS used_amount
FROM redemption JOIN definition USING (coupon_identifier) CROSS JOIN range(0, 60, 15) starts(minutes_back)
WHERE coupon_group_identifier IS NOT NULL GROUP BY ALL
