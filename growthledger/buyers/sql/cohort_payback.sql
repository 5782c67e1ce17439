-- uses: signup, money_flow
WITH member_months AS (
    SELECT user_identifier, date_trunc('month', signup_day)::DATE AS cohort_month,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-07-01')))::INT AS month_offset
    FROM signup
), monthly AS (
    SELECT cohort_month, month_offset, count(DISTINCT m.user_identifier) AS cohort_size,
           coalesce(sum(sold), 0)::BIGINT AS revenue, coalesce(sum(benefit), 0)::BIGINT AS coupon_cost,
           coalesce(sum(used_point), 0)::BIGINT AS point_cost
    FROM member_months m
    LEFT JOIN money_flow f ON f.user_identifier = m.user_identifier
        AND date_trunc('month', day) = cohort_month + to_months(month_offset)
    GROUP BY ALL
)
SELECT *, sum(revenue - coupon_cost - point_cost) OVER (PARTITION BY cohort_month ORDER BY month_offset)
              / cohort_size AS net_per_member
FROM monthly
