SELECT identifier, status,
       CASE status WHEN 'AVAILABLE' THEN 'available' WHEN 'USED' THEN 'used' WHEN 'EXPIRED' THEN 'expired'
                   ELSE if(status IS NULL, NULL, 'other') END AS bucket
FROM issued_coupon
