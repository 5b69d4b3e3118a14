"""Structured Streaming jobs that keep the audit store current."""
