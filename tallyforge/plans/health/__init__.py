"""Patient costs, claims and symptoms."""
