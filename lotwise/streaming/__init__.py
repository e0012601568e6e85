"""Structured Streaming jobs that apply request logs to snapshot tables."""
