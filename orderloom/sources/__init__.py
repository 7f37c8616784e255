"""Data I/O: scans with explicit schemas, file ingestion and atomically committed tables."""
