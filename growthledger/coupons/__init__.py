"""Coupon cost, redemption and audience analytics."""
