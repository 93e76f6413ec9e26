"""Jobs that maintain the reports' source tables: ingestion, merging, compaction and flattening."""
