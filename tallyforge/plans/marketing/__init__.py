"""Campaigns, advertisements and price series."""
