-- uses: sequenced_purchase, redemption, campaign_spend
WITH firsts AS (
    SELECT *, EXISTS (FROM redemption
                      WHERE user_identifier = o.user_identifier AND used_day = o.order_day) AS by_coupon,
           EXISTS (FROM campaign_spend
                   WHERE user_identifier = o.user_identifier AND used_day = o.order_day AND used_point > 0) AS by_points
    FROM sequenced_purchase o WHERE order_seq = 1
)
SELECT date_trunc('month', order_day)::DATE AS cohort_month,
       if(by_coupon, if(by_points, 'both', 'coupon'), if(by_points, 'points', 'none')) AS incentive,
       count(*) AS cohort_size,
       count(*) FILTER (days_to_next <= 4) AS within_4d, count(*) FILTER (days_to_next <= 7) AS within_7d,
       count(*) FILTER (days_to_next <= 10) AS within_10d, count(*) FILTER (days_to_next <= 14) AS within_14d
FROM firsts GROUP BY ALL
