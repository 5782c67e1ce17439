-- uses: purchase
WITH gaps AS (
    SELECT *, created_date > lag(created_date) OVER (PARTITION BY user_identifier ORDER BY created_date)
                  + INTERVAL 336 HOUR AS after_gap
    FROM purchase
), spells AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_identifier ORDER BY created_date) AS spell FROM gaps
)
SELECT user_identifier, min(created_date) AS spell_start, max(created_date) AS spell_end, count(*) AS order_count,
       coalesce(sum(amount), 0)::BIGINT AS revenue
FROM spells GROUP BY user_identifier, spell
