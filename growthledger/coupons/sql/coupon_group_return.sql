-- uses: coupon_order_attribution, definition
SELECT coupon_group_identifier, count(*) AS matched_count, coalesce(sum(benefit), 0)::BIGINT AS coupon_cost,
       coalesce(sum(order_share), 0) AS revenue, revenue / nullif(coupon_cost, 0) AS revenue_per_cost
FROM (SELECT identifier, order_amount / count(*) OVER (PARTITION BY order_id) AS order_share
      FROM coupon_order_attribution WHERE order_id IS NOT NULL)
JOIN issued_coupon USING (identifier) JOIN definition USING (coupon_identifier)
WHERE coupon_group_identifier IS NOT NULL
GROUP BY coupon_group_identifier
