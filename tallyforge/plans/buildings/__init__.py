"""Building meters and weather observations."""
