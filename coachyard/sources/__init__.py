"""Data sources and sinks: extracts and warehouses."""
