-- uses: issuance
SELECT issued_day, count(DISTINCT user_identifier) FILTER (status = 'USED') AS used_users FROM issuance GROUP BY ALL
