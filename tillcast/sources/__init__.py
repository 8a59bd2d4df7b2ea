"""Declared schemas, readers and writers for the raw extracts and the derived tables."""
