-- uses: redemption, definition
WITH weekly AS (
    SELECT date_trunc('week', used_day)::DATE AS week_start, coupon_identifier, coupon_name,
           coalesce(sum(benefit), 0)::BIGINT AS used_amount
    FROM redemption JOIN definition USING (coupon_identifier) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY used_amount DESC, coupon_identifier)::INT AS place,
           used_amount / nullif(sum(used_amount) OVER (PARTITION BY week_start), 0) AS spend_share
    FROM weekly
)
SELECT r.week_start, r.place, r.coupon_identifier, r.coupon_name, r.used_amount, r.spend_share,
       p.place AS previous_place
FROM ranked r LEFT JOIN ranked p ON p.coupon_identifier = r.coupon_identifier AND p.week_start = r.week_start - 7
WHERE r.place <= 10
