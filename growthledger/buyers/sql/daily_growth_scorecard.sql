-- uses: history_day, signup, purchase, first_order_days, issuance, redemption, campaign_spend
SELECT *, (coupon_cost + point_cost) / nullif(revenue, 0) AS incentive_share
FROM (SELECT report_day,
             (SELECT count(*) FROM signup WHERE signup_day = report_day) AS signups,
             (SELECT count(*) FROM purchase WHERE order_day = report_day) AS order_count,
             (SELECT count(DISTINCT user_identifier) FROM purchase WHERE order_day = report_day) AS buyers,
             (SELECT count(*) FROM first_order_days WHERE first_order_day = report_day) AS new_buyers,
             (SELECT coalesce(sum(amount), 0)::BIGINT FROM purchase WHERE order_day = report_day) AS revenue,
             (SELECT count(*) FROM issuance WHERE issued_day = report_day) AS coupons_issued,
             (SELECT coalesce(sum(benefit), 0)::BIGINT FROM redemption WHERE used_day = report_day) AS coupon_cost,
             (SELECT coalesce(sum(used_point), 0)::BIGINT FROM campaign_spend WHERE used_day = report_day) AS point_cost
      FROM history_day)
