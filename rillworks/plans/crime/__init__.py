"""Monthly crime data: drop folder ingestion, running totals, data quality and reports."""
