"""Data sources and sinks: input tables, the table store, exports and scratch storage."""
