"""Metrics for reward point grants, spend and outstanding balances."""
