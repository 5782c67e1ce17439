-- uses: purchase
WITH trial AS (
    SELECT DISTINCT ON (coupon_group_identifier, user_identifier) * FROM campaign_assignment
    WHERE arm IN ('TREATED', 'HOLDOUT') AND coupon_group_identifier IS NOT NULL AND assigned_at IS NOT NULL
      AND user_identifier IN (SELECT identifier FROM app_user WHERE level = 1)
    ORDER BY assigned_at, assignment_id
), outcome AS (
    SELECT coupon_group_identifier,
           (SELECT count(*) FROM purchase p WHERE p.user_identifier = t.user_identifier
              AND created_date >= assigned_at AND created_date < assigned_at + INTERVAL 336 HOUR) AS orders,
           if(arm = 'TREATED', 1, NULL) AS treated, if(arm = 'HOLDOUT', 1, NULL) AS held
    FROM trial t WHERE assigned_at + INTERVAL 336 HOUR <= '2024-07-14 15:00:00'
)
SELECT coupon_group_identifier, count(treated) AS treated_users, count(held) AS holdout_users,
       coalesce(sum(treated * orders), 0)::BIGINT AS treated_orders,
       coalesce(sum(held * orders), 0)::BIGINT AS holdout_orders,
       avg(treated * orders) - avg(held * orders) AS lift,
       sqrt(var_samp(treated * orders) / treated_users + var_samp(held * orders) / holdout_users) AS std_error,
       lift * treated_users AS extra_orders
FROM outcome GROUP BY coupon_group_identifier
