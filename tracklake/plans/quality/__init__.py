"""Data quality checks for fetches, raw and staged files, and warehouse tables."""
