"""Telecom: subscriber churn and revenue."""
