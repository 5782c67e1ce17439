-- The cells that each valid job computes, whether or not its sheet has a header for them.
-- uses: checked_job, job_coupon, labelled_record, signup_lag, sequenced_purchase, campaign_spend
WITH job AS (
    FROM checked_job WHERE error IS NULL
), covered AS (
    SELECT *, if(user_identifier IS NULL, NULL,
                 (user_identifier, coupon_identifier, min_order_amount, benefit, issue_kind)) AS holding
    FROM job JOIN job_coupon USING (job_name) JOIN labelled_record USING (coupon_identifier) WHERE label <> 'outlier'
), usage AS (
    SELECT job_name, issued_day, label, count(*) AS issued, count(*) FILTER (status = 'AVAILABLE') AS available,
           count(*) FILTER (status = 'USED') AS used,
           count(DISTINCT holding) FILTER (status = 'USED') / greatest(count(DISTINCT holding), 1) AS user_share
    FROM covered WHERE job_type = 'using_rate' AND got_date BETWEEN opens AND closes + INTERVAL 1 SECOND GROUP BY ALL
), cohort_members AS (
    SELECT job_name, cohort_day, lag_days, [NULL, 4, 7, 10] AS horizons
    FROM job JOIN signup_lag ON signup_at BETWEEN opens AND closes WHERE job_type = 'first_funnel'
    UNION ALL
    SELECT job_name, order_day, days_to_next, [NULL, 4, 7, 10, 14]
    FROM job JOIN sequenced_purchase ON order_seq = n_funnel AND created_date BETWEEN opens AND closes
    WHERE job_type = 'order_funnel'
), written_members AS (
    FROM cohort_members QUALIFY min(lag_days) OVER (PARTITION BY job_name, cohort_day) <= 4
)
SELECT job_name, used_day AS report_day, label AS header, sum(benefit)::DOUBLE AS cell_value
FROM covered WHERE job_type = 'used_amount' AND status = 'USED' AND used_date BETWEEN opens AND closes GROUP BY ALL
UNION ALL
SELECT job_name, issued_day,
       label || '_' || unnest(['issued_count', 'available_count', 'used_count', 'user_rate', 'use_rate']),
       unnest([issued, available, used, round_even(user_share * 1000, 0) / 1000,
               round_even(used / issued * 1000, 0) / 1000])
FROM usage
UNION ALL
SELECT job_name, cohort_day, coalesce('within_' || horizon || 'd', 'cohort_size'),
       count(*) FILTER (horizon IS NULL OR lag_days <= horizon)
FROM (SELECT *, unnest(horizons) AS horizon FROM written_members) GROUP BY ALL
UNION ALL
SELECT job_name, used_day, 'used_amount', sum(used_point)
FROM job JOIN campaign_spend
    ON created_date BETWEEN opens AND closes AND granted_at BETWEEN opens - INTERVAL 8 DAY AND closes
WHERE job_type = 'point_spend' GROUP BY ALL
