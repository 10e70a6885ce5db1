"""Structured Streaming jobs. Each is a function that applies one micro-batch to a table set."""
