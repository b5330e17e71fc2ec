"""Structured Streaming jobs. All of them can be restarted without losing or duplicating records."""
