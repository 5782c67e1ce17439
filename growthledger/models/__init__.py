"""Predictive and statistical models trained on order and incentive history."""
