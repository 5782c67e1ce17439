-- uses: purchase
SELECT DISTINCT user_identifier FROM purchase WHERE created_date BETWEEN '2023-12-31 15:00:00' AND '2024-06-30 14:59:59'
