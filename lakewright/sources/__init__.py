"""Data I/O: explicit schemas, landing zones, web feeds, sinks and the catalog."""
