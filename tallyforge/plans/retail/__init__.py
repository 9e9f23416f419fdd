"""Retail: demand, sales, product ratings and inventory."""
