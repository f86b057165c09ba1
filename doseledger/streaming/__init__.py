"""Structured Streaming jobs and the incremental logic that turns new rows into table changes."""
