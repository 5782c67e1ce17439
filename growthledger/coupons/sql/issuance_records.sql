-- uses: record
SELECT identifier, status, benefit, issue_kind FROM issued_coupon JOIN record USING (identifier)
