"""Readers and writers: CSV deliveries, warehouse tables, Parquet extracts and JDBC."""
