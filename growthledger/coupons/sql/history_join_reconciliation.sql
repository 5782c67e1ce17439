-- uses: redemption, record
SELECT used_day, count(*) AS redemptions, count(*) FILTER (k = 0) AS missing_count,
       count(*) FILTER (k > 1) AS multiple_count, sum(value)::BIGINT AS true_amount,
       sum(k * value)::BIGINT AS reported_amount, sum(if(k = 0, value, 0))::BIGINT AS lost_amount,
       sum(greatest(k - 1, 0) * value)::BIGINT AS extra_amount
FROM (SELECT used_day, coalesce(benefit, 0) AS value, (SELECT count(*) FROM record WHERE identifier = r.identifier) AS k
      FROM redemption r)
GROUP BY used_day
