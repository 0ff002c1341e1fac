"""Table maintenance: ingestion, restatement, repair and publishing."""
