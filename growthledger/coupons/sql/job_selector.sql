-- Every configured job with the list that counts for it.
SELECT j.*,
       CASE WHEN job_name IN (SELECT job_name FROM tracked_coupon WHERE coupon_group_identifier NOTNULL) THEN 'groups'
            WHEN job_name IN (SELECT job_name FROM tracked_coupon WHERE coupon_identifier NOTNULL) THEN 'coupons'
            ELSE 'none' END AS selector
FROM tracking_job j
