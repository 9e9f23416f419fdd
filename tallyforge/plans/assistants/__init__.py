"""Jobs that build the tables for the mail, support and office assistants."""
