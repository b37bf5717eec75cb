"""Warehouse layers built from the source text files: raw, staging, marts and coordinates."""
