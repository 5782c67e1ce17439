SELECT * FROM issued_coupon ANTI JOIN issued_coupon_change USING (identifier)
UNION ALL
SELECT * EXCLUDE (change_id, change_kind, changed_at) FROM issued_coupon_change
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY change_id DESC) = 1 AND change_kind <> 'DELETE'
