"""Read-only data quality checks. Each returns the rows that violate one category of rules."""
