"""Readers and writers for tables, layer catalogs, GeoTIFF folders and request logs."""
