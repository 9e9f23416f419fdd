"""Reusable DataFrame transformations. None of them requires an entire group to fit in one task."""
