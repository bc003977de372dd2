"""Data sources and sinks: Parquet folders, databases and job-managed tables."""
