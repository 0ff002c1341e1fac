"""Queries for each text processing stage, from raw HTML to weighted terms."""
