"""Data quality checks for extracts and warehouses. They return findings without modifying the data."""
