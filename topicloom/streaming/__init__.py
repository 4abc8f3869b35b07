"""Structured Streaming jobs. All can be restarted without data loss or duplicate rows."""
