"""Declared schemas, table readers and the legacy CSV line parser."""
