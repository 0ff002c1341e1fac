"""Data quality checks for previous and upcoming loads."""
