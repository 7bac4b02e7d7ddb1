"""Composite jobs: one snapshot end to end, warehouse loading, backfills and state merges."""
