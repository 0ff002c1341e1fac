"""Queries that run the daily loads against a scratch store."""
