SELECT * FROM point_grant WHERE status = 11 AND date BETWEEN '2023-12-23 15:00:00' AND '2024-06-30 14:59:59'
