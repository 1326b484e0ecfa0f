"""Data sources: the CSV drop folder, Kafka topics and stored Parquet tables."""
