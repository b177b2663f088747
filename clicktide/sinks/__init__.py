"""Output sinks: Parquet result tables and search indices."""
