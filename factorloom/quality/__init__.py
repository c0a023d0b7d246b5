"""Data quality checks. Each returns the rows that violate its rules, so an empty result means it passed."""
