"""Data lake I/O: directory layout, raw file formats and idempotent writes."""
