"""Document ingestion and search for tickets, policies and papers."""
