"""Structured Streaming jobs that keep responses, caches and layers up to date."""
