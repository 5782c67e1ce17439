-- uses: sequenced_purchase
WITH gaps AS (
    SELECT least(order_seq, 10)::INT AS step, (epoch_us(next_time) - epoch_us(created_date)) // 1000000 AS gap
    FROM sequenced_purchase WHERE next_time IS NOT NULL
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY step ORDER BY gap) // count(*) OVER (PARTITION BY step) AS reached
    FROM gaps
)
SELECT step, count(*) AS gap_count, avg(gap) AS mean_seconds,
       min(gap) FILTER (reached >= 25) AS p25_seconds, min(gap) FILTER (reached >= 50) AS p50_seconds,
       min(gap) FILTER (reached >= 75) AS p75_seconds, min(gap) FILTER (reached >= 90) AS p90_seconds
FROM ranked GROUP BY step
