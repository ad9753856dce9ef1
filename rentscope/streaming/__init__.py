"""Structured Streaming jobs that keep page coverage, snapshots and run counts current."""
