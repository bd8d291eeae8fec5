"""Data I/O: explicit schemas, file formats, catalog tables and versioned tables."""
