-- uses: issuance
SELECT issued_day, coupon_identifier, count(DISTINCT user_identifier) AS issued_users FROM issuance GROUP BY ALL
