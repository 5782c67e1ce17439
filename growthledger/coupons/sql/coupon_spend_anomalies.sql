-- uses: redemption, definition, history_day
WITH spend AS (
    SELECT coupon_group_identifier, used_day, sum(benefit) AS amount
    FROM redemption JOIN definition USING (coupon_identifier) WHERE coupon_group_identifier IS NOT NULL GROUP BY ALL
), dense AS (
    SELECT coupon_group_identifier, used_day, coalesce(amount, 0)::BIGINT AS used_amount
    FROM (SELECT DISTINCT coupon_group_identifier FROM spend)
    CROSS JOIN (SELECT report_day AS used_day FROM history_day)
    LEFT JOIN spend USING (coupon_group_identifier, used_day)
), tested AS (
    SELECT *, median(used_amount::DOUBLE) OVER earlier AS baseline, mad(used_amount::DOUBLE) OVER earlier AS spread
    FROM dense
    WINDOW earlier AS (PARTITION BY coupon_group_identifier ORDER BY used_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, if(used_amount > baseline, 'high', 'low') AS direction
FROM tested
WHERE used_day >= '2024-01-01' AND spread > 0 AND abs(used_amount - baseline) > 4 * spread
