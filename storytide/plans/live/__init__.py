"""Streaming queries, backfilled from the input tables."""
