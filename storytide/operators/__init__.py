"""DataFrame-to-DataFrame transformations, independent of the table store."""
