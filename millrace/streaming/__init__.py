"""Structured Streaming jobs that keep tables up to date. Each returns its running query."""
