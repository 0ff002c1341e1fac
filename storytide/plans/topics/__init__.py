"""Reports and alerts on topics."""
