"""Column expressions for business days, measures and funnel horizons."""
