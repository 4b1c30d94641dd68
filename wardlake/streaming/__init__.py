"""Structured Streaming jobs that incrementally update the object store and its tables."""
