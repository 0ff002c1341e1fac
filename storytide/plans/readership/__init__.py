"""Story readership reports."""
