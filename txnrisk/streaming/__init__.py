"""Structured Streaming jobs: decode preview, scoring with keyed sinks, backfill, live series."""
