-- uses: job_selector, job_coupon
SELECT job_name, selector, count(DISTINCT coupon_identifier) AS coupons, count(identifier) AS issued_count,
       coalesce(sum(benefit) FILTER (status = 'USED'), 0)::BIGINT AS used_amount,
       (SELECT coalesce(sum(benefit), 0)::BIGINT FROM issued_coupon WHERE status = 'USED')
           - used_amount AS missed_amount
FROM job_selector LEFT JOIN job_coupon USING (job_name) LEFT JOIN issued_coupon USING (coupon_identifier)
WHERE job_type IN ('used_amount', 'using_rate')
GROUP BY job_name, selector
