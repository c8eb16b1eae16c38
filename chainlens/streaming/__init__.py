"""Structured Streaming jobs: the raw topic log read continuously and written to the warehouse."""
