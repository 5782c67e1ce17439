WITH cells AS (
    SELECT 'app_user' AS table_name, created_date AS time,
           [identifier, level, epoch_us(created_date)] AS fields FROM app_user
    UNION ALL SELECT 'user_order', created_date,
           [order_id, user_identifier, kind, status, epoch_us(created_date), amount] FROM user_order
    UNION ALL SELECT 'coupon', NULL, [identifier, length(name), coupon_group_identifier] FROM coupon
    UNION ALL SELECT 'issued_coupon', got_date,
           [identifier, coupon_identifier, user_identifier, length(status), benefit, min_order_amount,
            epoch_us(got_date), epoch_us(used_date)] FROM issued_coupon
    UNION ALL SELECT 'coupon_issued_history', NULL,
           [issued_coupon_identifier, length(issue_kind)] FROM coupon_issued_history
    UNION ALL SELECT 'point_grant', date, [identifier, status, epoch_us(date), user_identifier, amount] FROM point_grant
    UNION ALL SELECT 'point_used_history', created_date,
           [accumulated_point_id, used_point, epoch_us(created_date)] FROM point_used_history
)
SELECT table_name, date_trunc('month', time + INTERVAL 9 HOUR)::DATE AS load_month, count(*) AS row_count,
       sum(length(fields) - list_count(fields))::BIGINT AS null_cells
FROM cells GROUP BY ALL
