WITH orders AS (
    SELECT o.*, u.identifier AS account, u.created_date AS signup_at,
           row_number() OVER (PARTITION BY o.user_identifier, o.created_date) AS copy
    FROM user_order o LEFT JOIN app_user u ON u.identifier = o.user_identifier
), records AS (
    SELECT identifier, row_number() OVER (PARTITION BY issued_coupon_identifier, issue_kind) AS copy
    FROM coupon_issued_history LEFT JOIN issued_coupon ON identifier = issued_coupon_identifier
), spends AS (
    SELECT *, row_number() OVER (PARTITION BY accumulated_point_id, used_point, created_date) AS copy
    FROM point_used_history LEFT JOIN point_grant ON identifier = accumulated_point_id
)
SELECT 'user_no_date' AS check_name, count(*) AS rows_checked, count(*) - count(created_date) AS violations
FROM app_user
UNION ALL SELECT 'order_no_user', count(*), count(*) - count(user_identifier) FROM orders
UNION ALL SELECT 'order_no_date', count(*), count(*) - count(created_date) FROM orders
UNION ALL SELECT 'order_unknown_user', count(*), count(user_identifier) - count(account) FROM orders
UNION ALL SELECT 'order_before_signup', count(*), count(*) FILTER (created_date < signup_at) FROM orders
UNION ALL SELECT 'order_sent_twice', count(*),
                 count(user_identifier) FILTER (copy > 1 AND created_date NOTNULL) FROM orders
UNION ALL SELECT 'history_orphan', count(*), count(*) - count(identifier) FROM records
UNION ALL SELECT 'history_repeated', count(*), count(*) FILTER (copy > 1) FROM records
UNION ALL SELECT 'spend_orphan', count(*), count(*) - count(identifier) FROM spends
UNION ALL SELECT 'spend_repeated', count(*), count(*) FILTER (copy > 1) FROM spends
UNION ALL SELECT 'spend_before_grant', count(*), count(*) FILTER (created_date < date) FROM spends
