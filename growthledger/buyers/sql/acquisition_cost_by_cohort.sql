-- uses: first_order_days, redemption, campaign_spend
SELECT date_trunc('week', first_order_day)::DATE AS cohort_week, count(*) AS new_buyers,
       coalesce(sum(coupons), 0)::BIGINT AS coupon_cost, coalesce(sum(points), 0)::BIGINT AS point_cost,
       (coupon_cost + point_cost) / new_buyers AS cost_per_buyer
FROM (SELECT first_order_day,
             (SELECT sum(benefit) FROM redemption
              WHERE user_identifier = b.user_identifier AND used_day <= b.first_order_day) AS coupons,
             (SELECT sum(used_point) FROM campaign_spend
              WHERE user_identifier = b.user_identifier AND used_day <= b.first_order_day) AS points
      FROM first_order_days b)
GROUP BY cohort_week
