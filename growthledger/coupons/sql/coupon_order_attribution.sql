-- uses: redemption, purchase
WITH candidates AS (
    SELECT DISTINCT ON (user_identifier, created_date) * FROM purchase ORDER BY user_identifier, created_date, order_id
)
SELECT DISTINCT ON (identifier) identifier, order_id, epoch_us(used_date) - epoch_us(created_date) AS offset_micros,
       amount AS order_amount, amount < min_order_amount AS below_minimum
FROM redemption r
LEFT JOIN candidates o ON o.user_identifier = r.user_identifier
    AND created_date BETWEEN used_date - INTERVAL 600 SECOND AND used_date + INTERVAL 600 SECOND
ORDER BY identifier, abs(offset_micros), created_date
