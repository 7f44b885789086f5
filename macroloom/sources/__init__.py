"""Data sources and sinks: landed tables, response payloads and output tables."""
