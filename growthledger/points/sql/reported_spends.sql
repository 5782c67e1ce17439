-- uses: campaign_spend
SELECT accumulated_point_id, used_point, created_date, used_day
FROM campaign_spend
WHERE created_date BETWEEN '2023-12-31 15:00:00' AND '2024-06-30 14:59:59'
  AND granted_at BETWEEN '2023-12-23 15:00:00' AND '2024-06-30 14:59:59'
