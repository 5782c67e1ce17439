-- The issuance records, keyed as issued coupons are.
SELECT issued_coupon_identifier AS identifier, issue_kind FROM coupon_issued_history
