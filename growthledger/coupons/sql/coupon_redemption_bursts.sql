-- uses: redemption
WITH periods AS (
    SELECT user_identifier, used_date AS peak_start, count(*) OVER period AS peak_count,
           sum(coalesce(benefit, 0)) OVER period::BIGINT AS peak_amount,
           count(*) OVER (PARTITION BY user_identifier) AS total_count
    FROM redemption WHERE user_identifier IS NOT NULL
    WINDOW period AS (PARTITION BY user_identifier ORDER BY epoch_us(used_date)
                      RANGE BETWEEN CURRENT ROW AND 86399999999 FOLLOWING)
)
SELECT DISTINCT ON (user_identifier) * FROM periods WHERE peak_count >= 4
ORDER BY user_identifier, peak_count DESC, peak_start
