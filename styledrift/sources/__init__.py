"""Data sources and sinks: Parquet and CSV tables, versioned outputs and shared scratch storage."""
