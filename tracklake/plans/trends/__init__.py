"""Charts and trends, with songs deduplicated across loads."""
