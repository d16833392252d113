"""Data sources and sinks: declared schemas, readers, output folders and shared storage."""
