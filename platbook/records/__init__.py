"""Casting, deduplication, merging and validation of collected records and rejects."""
