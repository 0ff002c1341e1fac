"""Queries that fit machine learning models on story text."""
