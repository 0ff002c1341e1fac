"""Queries for the story fact table and its intermediate tables."""
