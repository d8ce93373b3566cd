"""Data quality checks for the warehouse tables and their joins."""
