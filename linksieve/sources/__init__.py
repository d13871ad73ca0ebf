"""Data sources and sinks: Parquet tables, CSV deliveries and stored results."""
