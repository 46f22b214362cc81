"""Reading the raw tables and writing results."""
