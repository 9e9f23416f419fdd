"""Workforce: employee directories, employment history, salaries and HR models."""
