"""Data quality checks for the source tables and the warehouse."""
