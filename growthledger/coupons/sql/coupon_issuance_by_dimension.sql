-- uses: labelled_record
SELECT issued_day, coupon_name AS dimension, min_order_amount, benefit, issue_kind,
       count(*) AS issued_count,
       count(DISTINCT user_identifier) AS issued_users,
       count(*) FILTER (status = 'AVAILABLE') AS available_count,
       count(*) FILTER (status = 'USED') AS used_count,
       count(DISTINCT user_identifier) FILTER (status = 'USED') AS used_users,
       count(*) FILTER (status = 'EXPIRED') AS expired_count,
       count(status) - available_count - used_count - expired_count AS other_count,
       if(used_count = issued_count, benefit, coalesce(benefit, 0)) * used_count AS used_amount
FROM labelled_record
WHERE got_date IS NOT NULL
GROUP BY issued_day, coupon_name, min_order_amount, benefit, issue_kind
