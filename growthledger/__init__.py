"""Growth metrics for a commerce service on Spark: coupons, order funnels, points and their reports."""

__version__ = "0.2.0"
