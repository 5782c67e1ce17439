-- uses: issuance
SELECT issued_day, coalesce(sum(benefit), 0)::BIGINT AS issued_amount,
       coalesce(sum(benefit) FILTER (status = 'USED'), 0)::BIGINT AS used_amount
FROM issuance GROUP BY issued_day
