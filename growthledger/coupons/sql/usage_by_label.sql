-- A user counts once for every combination of coupon, terms and issue kind that they hold.
-- uses: labelled_record
SELECT issued_day, label, count(*) AS issued_count, count(DISTINCT holding) AS issued_users,
       count(*) FILTER (status = 'AVAILABLE') AS available_count, count(*) FILTER (status = 'USED') AS used_count,
       count(DISTINCT holding) FILTER (status = 'USED') AS used_users,
       count(*) FILTER (status = 'EXPIRED') AS expired_count,
       round_even(used_users / greatest(issued_users, 1) * 1000, 0) / 1000 AS user_rate,
       round_even(used_count / issued_count * 1000, 0) / 1000 AS use_rate
FROM (SELECT *, if(user_identifier IS NULL, NULL,
                   (user_identifier, coupon_identifier, min_order_amount, benefit, issue_kind)) AS holding
      FROM labelled_record)
WHERE issued_day IS NOT NULL AND label <> 'outlier'
GROUP BY issued_day, label
