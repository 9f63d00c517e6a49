"""Structured Streaming jobs: running counts of arriving comments and continuous
ingest of segment payloads, each restartable from its checkpoint."""
