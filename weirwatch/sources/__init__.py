"""Data sources and sinks: tables, CSV files, topics, logs and reports."""
