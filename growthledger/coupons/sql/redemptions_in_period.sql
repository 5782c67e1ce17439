-- uses: redemption
SELECT identifier, used_date, used_day, benefit
FROM redemption WHERE used_date BETWEEN '2023-12-31 15:00:00' AND '2024-06-30 14:59:59'
