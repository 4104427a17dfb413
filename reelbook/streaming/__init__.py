"""Structured Streaming jobs that incrementally update stored tables from entries and edits."""
