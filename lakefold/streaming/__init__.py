"""Structured Streaming jobs that keep lookups and counts current while lake tables arrive in batches."""
