-- The coupon definitions that each configured job selects.
-- uses: job_selector
SELECT DISTINCT job_name, c.identifier AS coupon_identifier
FROM job_selector JOIN tracked_coupon t USING (job_name)
JOIN coupon c ON if(selector = 'groups', c.coupon_group_identifier = t.coupon_group_identifier,
                    c.identifier = t.coupon_identifier)
