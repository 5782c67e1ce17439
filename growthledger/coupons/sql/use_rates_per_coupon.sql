SELECT coupon_identifier, round_even(count(*) FILTER (status = 'USED') / count(*) * 1000, 0) / 1000 AS use_rate,
       round_even(count(DISTINCT user_identifier) FILTER (status = 'USED')
                  / greatest(count(DISTINCT user_identifier), 1) * 1000, 0) / 1000 AS user_rate
FROM issued_coupon GROUP BY coupon_identifier
