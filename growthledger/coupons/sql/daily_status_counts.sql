-- uses: issuance
SELECT issued_day, count(*) AS issued_count, count(*) FILTER (status = 'AVAILABLE') AS available_count,
       count(*) FILTER (status = 'USED') AS used_count, count(*) FILTER (status = 'EXPIRED') AS expired_count,
       count(status) - available_count - used_count - expired_count AS other_count
FROM issuance GROUP BY issued_day
