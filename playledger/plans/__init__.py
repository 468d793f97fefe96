"""Multi-step jobs that write: star builds, reports, history, merges and ingest."""
