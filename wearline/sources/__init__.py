"""Readers and writers for text files, the raw, curated and published zones, and the catalog."""
