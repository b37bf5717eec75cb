"""Data quality checks for values that staging drops or nulls, and invalid values that it accepts."""
